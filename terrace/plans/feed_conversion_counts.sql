-- Per kept column of the text export: NULL values, values that convert and values that fail.
WITH converted AS (
    SELECT
        VendorID AS raw_VendorID,
        CASE WHEN regexp_full_match(trim(VendorID, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(VendorID, ' ' || chr(9)) AS INTEGER) END AS VendorID,
        tpep_pickup_datetime AS raw_tpep_pickup_datetime,
        CASE WHEN regexp_full_match(trim(tpep_pickup_datetime, ' ' || chr(9)), '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(trim(tpep_pickup_datetime, ' ' || chr(9)) AS TIMESTAMP) END AS tpep_pickup_datetime,
        tpep_dropoff_datetime AS raw_tpep_dropoff_datetime,
        CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime, ' ' || chr(9)), '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(trim(tpep_dropoff_datetime, ' ' || chr(9)) AS TIMESTAMP) END AS tpep_dropoff_datetime,
        passenger_count AS raw_passenger_count,
        CASE WHEN regexp_full_match(trim(passenger_count, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(passenger_count, ' ' || chr(9)) AS INTEGER) END AS passenger_count,
        trip_distance AS raw_trip_distance,
        CASE WHEN regexp_full_match(trim(trip_distance, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(trip_distance, ' ' || chr(9)) AS DOUBLE) END AS trip_distance,
        PULocationID AS raw_PULocationID,
        CASE WHEN regexp_full_match(trim(PULocationID, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(PULocationID, ' ' || chr(9)) AS INTEGER) END AS PULocationID,
        DOLocationID AS raw_DOLocationID,
        CASE WHEN regexp_full_match(trim(DOLocationID, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOLocationID, ' ' || chr(9)) AS INTEGER) END AS DOLocationID,
        payment_type AS raw_payment_type,
        CASE WHEN regexp_full_match(trim(payment_type, ' ' || chr(9)), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_type, ' ' || chr(9)) AS INTEGER) END AS payment_type,
        fare_amount AS raw_fare_amount,
        CASE WHEN regexp_full_match(trim(fare_amount, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(fare_amount, ' ' || chr(9)) AS DOUBLE) END AS fare_amount,
        extra AS raw_extra,
        CASE WHEN regexp_full_match(trim(extra, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(extra, ' ' || chr(9)) AS DOUBLE) END AS extra,
        mta_tax AS raw_mta_tax,
        CASE WHEN regexp_full_match(trim(mta_tax, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(mta_tax, ' ' || chr(9)) AS DOUBLE) END AS mta_tax,
        tip_amount AS raw_tip_amount,
        CASE WHEN regexp_full_match(trim(tip_amount, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tip_amount, ' ' || chr(9)) AS DOUBLE) END AS tip_amount,
        tolls_amount AS raw_tolls_amount,
        CASE WHEN regexp_full_match(trim(tolls_amount, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(tolls_amount, ' ' || chr(9)) AS DOUBLE) END AS tolls_amount,
        improvement_surcharge AS raw_improvement_surcharge,
        CASE WHEN regexp_full_match(trim(improvement_surcharge, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(improvement_surcharge, ' ' || chr(9)) AS DOUBLE) END AS improvement_surcharge,
        total_amount AS raw_total_amount,
        CASE WHEN regexp_full_match(trim(total_amount, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(total_amount, ' ' || chr(9)) AS DOUBLE) END AS total_amount
    FROM trip_feed_text
)
,
counts AS (
    SELECT
        count(*) FILTER (WHERE raw_VendorID IS NULL) AS n00,
        count(*) FILTER (WHERE VendorID IS NOT NULL) AS c00,
        count(*) FILTER (WHERE raw_VendorID IS NOT NULL AND VendorID IS NULL) AS f00,
        count(*) FILTER (WHERE raw_tpep_pickup_datetime IS NULL) AS n01,
        count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL) AS c01,
        count(*) FILTER (WHERE raw_tpep_pickup_datetime IS NOT NULL AND tpep_pickup_datetime IS NULL) AS f01,
        count(*) FILTER (WHERE raw_tpep_dropoff_datetime IS NULL) AS n02,
        count(*) FILTER (WHERE tpep_dropoff_datetime IS NOT NULL) AS c02,
        count(*) FILTER (WHERE raw_tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime IS NULL) AS f02,
        count(*) FILTER (WHERE raw_passenger_count IS NULL) AS n03,
        count(*) FILTER (WHERE passenger_count IS NOT NULL) AS c03,
        count(*) FILTER (WHERE raw_passenger_count IS NOT NULL AND passenger_count IS NULL) AS f03,
        count(*) FILTER (WHERE raw_trip_distance IS NULL) AS n04,
        count(*) FILTER (WHERE trip_distance IS NOT NULL) AS c04,
        count(*) FILTER (WHERE raw_trip_distance IS NOT NULL AND trip_distance IS NULL) AS f04,
        count(*) FILTER (WHERE raw_PULocationID IS NULL) AS n05,
        count(*) FILTER (WHERE PULocationID IS NOT NULL) AS c05,
        count(*) FILTER (WHERE raw_PULocationID IS NOT NULL AND PULocationID IS NULL) AS f05,
        count(*) FILTER (WHERE raw_DOLocationID IS NULL) AS n06,
        count(*) FILTER (WHERE DOLocationID IS NOT NULL) AS c06,
        count(*) FILTER (WHERE raw_DOLocationID IS NOT NULL AND DOLocationID IS NULL) AS f06,
        count(*) FILTER (WHERE raw_payment_type IS NULL) AS n07,
        count(*) FILTER (WHERE payment_type IS NOT NULL) AS c07,
        count(*) FILTER (WHERE raw_payment_type IS NOT NULL AND payment_type IS NULL) AS f07,
        count(*) FILTER (WHERE raw_fare_amount IS NULL) AS n08,
        count(*) FILTER (WHERE fare_amount IS NOT NULL) AS c08,
        count(*) FILTER (WHERE raw_fare_amount IS NOT NULL AND fare_amount IS NULL) AS f08,
        count(*) FILTER (WHERE raw_extra IS NULL) AS n09,
        count(*) FILTER (WHERE extra IS NOT NULL) AS c09,
        count(*) FILTER (WHERE raw_extra IS NOT NULL AND extra IS NULL) AS f09,
        count(*) FILTER (WHERE raw_mta_tax IS NULL) AS n10,
        count(*) FILTER (WHERE mta_tax IS NOT NULL) AS c10,
        count(*) FILTER (WHERE raw_mta_tax IS NOT NULL AND mta_tax IS NULL) AS f10,
        count(*) FILTER (WHERE raw_tip_amount IS NULL) AS n11,
        count(*) FILTER (WHERE tip_amount IS NOT NULL) AS c11,
        count(*) FILTER (WHERE raw_tip_amount IS NOT NULL AND tip_amount IS NULL) AS f11,
        count(*) FILTER (WHERE raw_tolls_amount IS NULL) AS n12,
        count(*) FILTER (WHERE tolls_amount IS NOT NULL) AS c12,
        count(*) FILTER (WHERE raw_tolls_amount IS NOT NULL AND tolls_amount IS NULL) AS f12,
        count(*) FILTER (WHERE raw_improvement_surcharge IS NULL) AS n13,
        count(*) FILTER (WHERE improvement_surcharge IS NOT NULL) AS c13,
        count(*) FILTER (WHERE raw_improvement_surcharge IS NOT NULL AND improvement_surcharge IS NULL) AS f13,
        count(*) FILTER (WHERE raw_total_amount IS NULL) AS n14,
        count(*) FILTER (WHERE total_amount IS NOT NULL) AS c14,
        count(*) FILTER (WHERE raw_total_amount IS NOT NULL AND total_amount IS NULL) AS f14
    FROM converted
)
SELECT column_name, target_type, null_values, converted, failed
FROM (
SELECT 0 AS position, 'VendorID' AS column_name, 'int' AS target_type, CAST(n00 AS BIGINT) AS null_values, CAST(c00 AS BIGINT) AS converted, CAST(f00 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 1 AS position, 'tpep_pickup_datetime' AS column_name, 'timestamp' AS target_type, CAST(n01 AS BIGINT) AS null_values, CAST(c01 AS BIGINT) AS converted, CAST(f01 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 2 AS position, 'tpep_dropoff_datetime' AS column_name, 'timestamp' AS target_type, CAST(n02 AS BIGINT) AS null_values, CAST(c02 AS BIGINT) AS converted, CAST(f02 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 3 AS position, 'passenger_count' AS column_name, 'int' AS target_type, CAST(n03 AS BIGINT) AS null_values, CAST(c03 AS BIGINT) AS converted, CAST(f03 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 4 AS position, 'trip_distance' AS column_name, 'double' AS target_type, CAST(n04 AS BIGINT) AS null_values, CAST(c04 AS BIGINT) AS converted, CAST(f04 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 5 AS position, 'PULocationID' AS column_name, 'int' AS target_type, CAST(n05 AS BIGINT) AS null_values, CAST(c05 AS BIGINT) AS converted, CAST(f05 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 6 AS position, 'DOLocationID' AS column_name, 'int' AS target_type, CAST(n06 AS BIGINT) AS null_values, CAST(c06 AS BIGINT) AS converted, CAST(f06 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 7 AS position, 'payment_type' AS column_name, 'int' AS target_type, CAST(n07 AS BIGINT) AS null_values, CAST(c07 AS BIGINT) AS converted, CAST(f07 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 8 AS position, 'fare_amount' AS column_name, 'double' AS target_type, CAST(n08 AS BIGINT) AS null_values, CAST(c08 AS BIGINT) AS converted, CAST(f08 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 9 AS position, 'extra' AS column_name, 'double' AS target_type, CAST(n09 AS BIGINT) AS null_values, CAST(c09 AS BIGINT) AS converted, CAST(f09 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 10 AS position, 'mta_tax' AS column_name, 'double' AS target_type, CAST(n10 AS BIGINT) AS null_values, CAST(c10 AS BIGINT) AS converted, CAST(f10 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 11 AS position, 'tip_amount' AS column_name, 'double' AS target_type, CAST(n11 AS BIGINT) AS null_values, CAST(c11 AS BIGINT) AS converted, CAST(f11 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 12 AS position, 'tolls_amount' AS column_name, 'double' AS target_type, CAST(n12 AS BIGINT) AS null_values, CAST(c12 AS BIGINT) AS converted, CAST(f12 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 13 AS position, 'improvement_surcharge' AS column_name, 'double' AS target_type, CAST(n13 AS BIGINT) AS null_values, CAST(c13 AS BIGINT) AS converted, CAST(f13 AS BIGINT) AS failed FROM counts
UNION ALL
SELECT 14 AS position, 'total_amount' AS column_name, 'double' AS target_type, CAST(n14 AS BIGINT) AS null_values, CAST(c14 AS BIGINT) AS converted, CAST(f14 AS BIGINT) AS failed FROM counts
)
ORDER BY position
