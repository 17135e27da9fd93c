-- NULL count of every column of the landed yellow file, as not-null test results.
WITH counts AS (
    SELECT
        count(*) FILTER (WHERE VendorID IS NULL) AS c01,
        count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS c02,
        count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS c03,
        count(*) FILTER (WHERE passenger_count IS NULL) AS c04,
        count(*) FILTER (WHERE trip_distance IS NULL) AS c05,
        count(*) FILTER (WHERE RatecodeID IS NULL) AS c06,
        count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS c07,
        count(*) FILTER (WHERE PULocationID IS NULL) AS c08,
        count(*) FILTER (WHERE DOLocationID IS NULL) AS c09,
        count(*) FILTER (WHERE payment_type IS NULL) AS c10,
        count(*) FILTER (WHERE fare_amount IS NULL) AS c11,
        count(*) FILTER (WHERE extra IS NULL) AS c12,
        count(*) FILTER (WHERE mta_tax IS NULL) AS c13,
        count(*) FILTER (WHERE tip_amount IS NULL) AS c14,
        count(*) FILTER (WHERE tolls_amount IS NULL) AS c15,
        count(*) FILTER (WHERE improvement_surcharge IS NULL) AS c16,
        count(*) FILTER (WHERE total_amount IS NULL) AS c17,
        count(*) FILTER (WHERE congestion_surcharge IS NULL) AS c18,
        count(*) FILTER (WHERE Airport_fee IS NULL) AS c19
    FROM yellow_trips
),
tests(column_name, failures) AS (
    SELECT unnest([
        'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
        'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount',
        'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
        'congestion_surcharge', 'Airport_fee'
    ]),
    unnest([c01, c02, c03, c04, c05, c06, c07, c08, c09, c10, c11, c12, c13, c14, c15, c16, c17, c18, c19])
    FROM counts
)
SELECT
    'yellow_trips' AS table_name,
    column_name,
    'not_null' AS "check",
    CAST(failures AS BIGINT) AS failures,
    failures = 0 AS passed
FROM tests
