-- Daily revenue by payment label over both yellow deliveries, where a row of the resent file that
-- exactly repeats a row of the first delivery (as bags, in all delivered columns) is counted once.
WITH first_delivery AS (
    SELECT CAST(VendorID AS DOUBLE) AS vendor_id, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_at,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_at, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS rate_code,
           store_and_fwd_flag, CAST(PULocationID AS DOUBLE) AS pickup_location_id,
           CAST(DOLocationID AS DOUBLE) AS dropoff_location_id, CAST(payment_type AS DOUBLE) AS payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee
    FROM yellow_trips
),
later_delivery AS (
    SELECT CAST(VendorID AS DOUBLE) AS vendor_id, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_at,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_at, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS rate_code,
           store_and_fwd_flag, CAST(PULocationID AS DOUBLE) AS pickup_location_id,
           CAST(DOLocationID AS DOUBLE) AS dropoff_location_id, CAST(payment_type AS DOUBLE) AS payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee
    FROM yellow_trips_resent
),
merged AS (
    SELECT * FROM first_delivery
    UNION ALL
    (SELECT * FROM later_delivery EXCEPT ALL SELECT * FROM first_delivery)
)
SELECT
    pickup_date,
    CASE payment_type
        WHEN 1 THEN 'credit_card'
        WHEN 2 THEN 'cash'
        WHEN 3 THEN 'no_charge'
        WHEN 4 THEN 'dispute'
        WHEN 5 THEN 'unknown'
        WHEN 6 THEN 'voided_trip'
        ELSE 'not_provided'
    END AS payment_type_name,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sum(trunc(passenger_count)) AS BIGINT) AS passenger_count,
    sum(trip_distance) AS total_trip_distance,
    sum(fare_amount) AS fare_amount,
    sum(tip_amount) AS tip_amount,
    sum(tolls_amount) AS tolls_amount,
    sum(total_amount) AS total_revenue,
    avg(total_amount) AS average_trip_amount
FROM merged
WHERE pickup_at IS NOT NULL
  AND dropoff_at IS NOT NULL
  AND total_amount IS NOT NULL
  AND total_amount >= 0
  AND trip_distance >= 0
GROUP BY 1, 2
