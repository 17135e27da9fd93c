-- Daily revenue by payment label over both yellow deliveries, each row counted once per file
-- (without the run's time stamp). Drifted doubles become ints by truncation toward zero.
WITH trips AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS INTEGER) AS passenger_count,
           trip_distance, CAST(payment_type AS INTEGER) AS payment_type, fare_amount, tip_amount, tolls_amount, total_amount
    FROM yellow_trips
    UNION ALL
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
           trip_distance, CAST(payment_type AS INTEGER) AS payment_type, fare_amount, tip_amount, tolls_amount, total_amount
    FROM yellow_trips_resent
)
SELECT
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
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
    CAST(sum(passenger_count) AS BIGINT) AS passenger_count,
    sum(trip_distance) AS total_trip_distance,
    sum(fare_amount) AS fare_amount,
    sum(tip_amount) AS tip_amount,
    sum(tolls_amount) AS tolls_amount,
    sum(total_amount) AS total_revenue,
    avg(total_amount) AS average_trip_amount
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL
  AND tpep_dropoff_datetime IS NOT NULL
  AND total_amount IS NOT NULL
  AND total_amount >= 0
  AND trip_distance >= 0
GROUP BY 1, 2
