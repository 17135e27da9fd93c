-- Green-cab daily revenue by payment label from the landed green file (without the run's time stamp).
SELECT
    CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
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
    CAST(sum(CAST(passenger_count AS INTEGER)) AS BIGINT) AS passenger_count,
    sum(trip_distance) AS total_trip_distance,
    sum(fare_amount) AS fare_amount,
    sum(tip_amount) AS tip_amount,
    sum(tolls_amount) AS tolls_amount,
    sum(total_amount) AS total_revenue,
    avg(total_amount) AS average_trip_amount
FROM green_trips
WHERE lpep_pickup_datetime IS NOT NULL
  AND lpep_dropoff_datetime IS NOT NULL
  AND total_amount IS NOT NULL
  AND total_amount >= 0
  AND trip_distance >= 0
GROUP BY 1, 2
