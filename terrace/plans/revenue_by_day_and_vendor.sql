-- Curated yellow trips per pickup day and vendor: trips, passengers, revenue and mean total.
SELECT
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(VendorID AS INTEGER) AS vendor_id,
    CAST(count(*) AS BIGINT) AS trip_count,
    CAST(sum(CAST(passenger_count AS INTEGER)) AS BIGINT) AS passenger_count,
    sum(total_amount) AS total_revenue,
    avg(total_amount) AS average_trip_amount
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
  AND tpep_dropoff_datetime IS NOT NULL
  AND total_amount IS NOT NULL
  AND total_amount >= 0
  AND trip_distance >= 0
GROUP BY 1, 2
