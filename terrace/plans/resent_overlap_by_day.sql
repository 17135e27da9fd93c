-- Per pickup day of the resent delivery: its rows, rows exactly repeating the first delivery
-- (as bags, in all delivered columns), and new rows.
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
repeated AS (
    SELECT pickup_date, count(*) AS repeated_rows
    FROM (SELECT * FROM later_delivery INTERSECT ALL SELECT * FROM first_delivery)
    GROUP BY pickup_date
),
totals AS (
    SELECT pickup_date, count(*) AS delivery_rows FROM later_delivery GROUP BY pickup_date
)
SELECT
    t.pickup_date,
    CAST(t.delivery_rows AS BIGINT) AS delivery_rows,
    CAST(coalesce(r.repeated_rows, 0) AS BIGINT) AS repeated_rows,
    CAST(t.delivery_rows - coalesce(r.repeated_rows, 0) AS BIGINT) AS new_rows
FROM totals t LEFT JOIN repeated r ON t.pickup_date IS NOT DISTINCT FROM r.pickup_date
