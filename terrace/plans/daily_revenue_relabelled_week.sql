-- Each pickup day's revenue by payment label, with payment code 0 as flex_fare from January 8 to 14 only.
SELECT
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CASE
        WHEN payment_type = 0 AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-08' AND DATE '2024-01-14' THEN 'flex_fare'
        WHEN payment_type = 1 THEN 'credit_card'
        WHEN payment_type = 2 THEN 'cash'
        WHEN payment_type = 3 THEN 'no_charge'
        WHEN payment_type = 4 THEN 'dispute'
        WHEN payment_type = 5 THEN 'unknown'
        WHEN payment_type = 6 THEN 'voided_trip'
        ELSE 'not_provided'
    END AS payment_type_name,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sum(CAST(passenger_count AS INTEGER)) AS BIGINT) AS passenger_count,
    sum(trip_distance) AS total_trip_distance,
    sum(fare_amount) AS fare_amount,
    sum(tip_amount) AS tip_amount,
    sum(tolls_amount) AS tolls_amount,
    sum(total_amount) AS total_revenue,
    avg(total_amount) AS average_trip_amount
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
  AND tpep_dropoff_datetime IS NOT NULL
  AND total_amount IS NOT NULL
  AND total_amount >= 0
  AND trip_distance >= 0
GROUP BY 1, 2
