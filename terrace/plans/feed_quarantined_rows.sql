-- Rows of the text export with at least one value that fails conversion, naming the failing columns.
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
flagged AS (
    SELECT
        raw_VendorID AS VendorID,
        raw_tpep_pickup_datetime AS tpep_pickup_datetime,
        raw_tpep_dropoff_datetime AS tpep_dropoff_datetime,
        raw_passenger_count AS passenger_count,
        raw_trip_distance AS trip_distance,
        raw_PULocationID AS PULocationID,
        raw_DOLocationID AS DOLocationID,
        raw_payment_type AS payment_type,
        raw_fare_amount AS fare_amount,
        raw_extra AS extra,
        raw_mta_tax AS mta_tax,
        raw_tip_amount AS tip_amount,
        raw_tolls_amount AS tolls_amount,
        raw_improvement_surcharge AS improvement_surcharge,
        raw_total_amount AS total_amount,
        list_filter([
            CASE WHEN raw_VendorID IS NOT NULL AND VendorID IS NULL THEN 'VendorID' END,
            CASE WHEN raw_tpep_pickup_datetime IS NOT NULL AND tpep_pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END,
            CASE WHEN raw_tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END,
            CASE WHEN raw_passenger_count IS NOT NULL AND passenger_count IS NULL THEN 'passenger_count' END,
            CASE WHEN raw_trip_distance IS NOT NULL AND trip_distance IS NULL THEN 'trip_distance' END,
            CASE WHEN raw_PULocationID IS NOT NULL AND PULocationID IS NULL THEN 'PULocationID' END,
            CASE WHEN raw_DOLocationID IS NOT NULL AND DOLocationID IS NULL THEN 'DOLocationID' END,
            CASE WHEN raw_payment_type IS NOT NULL AND payment_type IS NULL THEN 'payment_type' END,
            CASE WHEN raw_fare_amount IS NOT NULL AND fare_amount IS NULL THEN 'fare_amount' END,
            CASE WHEN raw_extra IS NOT NULL AND extra IS NULL THEN 'extra' END,
            CASE WHEN raw_mta_tax IS NOT NULL AND mta_tax IS NULL THEN 'mta_tax' END,
            CASE WHEN raw_tip_amount IS NOT NULL AND tip_amount IS NULL THEN 'tip_amount' END,
            CASE WHEN raw_tolls_amount IS NOT NULL AND tolls_amount IS NULL THEN 'tolls_amount' END,
            CASE WHEN raw_improvement_surcharge IS NOT NULL AND improvement_surcharge IS NULL THEN 'improvement_surcharge' END,
            CASE WHEN raw_total_amount IS NOT NULL AND total_amount IS NULL THEN 'total_amount' END
        ], lambda x: x IS NOT NULL) AS bad_columns
    FROM converted
)
SELECT *
FROM flagged
WHERE len(bad_columns) > 0
