-- Per daily file, the rows that its first and its latest copy hold beyond each other, as bags of rows.
WITH copies AS (
    SELECT *,
        delivered_at = min(delivered_at) OVER (PARTITION BY file_id) AS is_first,
        delivered_at = max(delivered_at) OVER (PARTITION BY file_id) AS is_latest
    FROM trip_deliveries
),
balances AS (
    SELECT file_id,
        count(*) FILTER (is_latest) AS landed,
        count(*) FILTER (is_first) AS loaded
    FROM copies
    GROUP BY file_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
        PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
)
SELECT
    file_id,
    CAST(sum(landed) AS BIGINT) AS landed_rows,
    CAST(sum(loaded) AS BIGINT) AS raw_rows,
    CAST(sum(greatest(landed - loaded, 0)) AS BIGINT) AS missing_rows,
    CAST(sum(greatest(loaded - landed, 0)) AS BIGINT) AS surplus_rows,
    bool_and(landed = loaded) AS matches
FROM balances
GROUP BY file_id
