-- Per copy of a daily file and delay in days: the trips that first arrived with it, that long after their pickup day.
-- The n-th of several equal rows arrives with the first copy that holds n of them.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_id, delivered_at, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
        PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
    ) AS repeat_no
    FROM trip_deliveries
),
arrivals AS (
    SELECT file_id, tpep_pickup_datetime, min(delivered_at) AS delivered_at
    FROM numbered
    GROUP BY file_id, repeat_no, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
        PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
)
SELECT
    file_id,
    delivered_at,
    CAST(date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(delivered_at AS DATE)) AS INTEGER) AS delay_days,
    CAST(count(*) AS BIGINT) AS late_trips
FROM arrivals
WHERE CAST(delivered_at AS DATE) > CAST(tpep_pickup_datetime AS DATE)
GROUP BY 1, 2, 3
