-- The text export in base trip columns; values that are not plain literals become NULL.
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
SELECT
    VendorID AS vendor_id,
    tpep_pickup_datetime AS pickup_at,
    tpep_dropoff_datetime AS dropoff_at,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    passenger_count AS passenger_count,
    trip_distance AS trip_distance,
    PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id,
    payment_type AS payment_type,
    fare_amount AS fare_amount,
    extra AS extra_amount,
    mta_tax AS mta_tax,
    tip_amount AS tip_amount,
    tolls_amount AS tolls_amount,
    improvement_surcharge AS improvement_surcharge,
    total_amount AS total_amount
FROM converted
