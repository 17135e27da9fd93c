-- Every version of daily revenue by payment label: the report over the copies in force is worked out for
-- each landing time, and equal reports of neighbouring times are one version.
WITH copies AS (
    SELECT DISTINCT file_id, delivered_at FROM trip_deliveries
),
spans AS (
    SELECT file_id, delivered_at, lead(delivered_at) OVER (PARTITION BY file_id ORDER BY delivered_at) AS replaced_at
    FROM copies
),
moments AS (
    SELECT moment, row_number() OVER (ORDER BY moment) AS moment_no
    FROM (SELECT DISTINCT delivered_at AS moment FROM copies)
),
labelled AS (
    SELECT file_id, delivered_at, total_amount,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        CASE payment_type
        WHEN 1 THEN 'credit_card'
        WHEN 2 THEN 'cash'
        WHEN 3 THEN 'no_charge'
        WHEN 4 THEN 'dispute'
        WHEN 5 THEN 'unknown'
        WHEN 6 THEN 'voided_trip'
        ELSE 'not_provided'
    END AS payment_type_name
    FROM trip_deliveries
    WHERE tpep_pickup_datetime IS NOT NULL
  AND tpep_dropoff_datetime IS NOT NULL
  AND total_amount >= 0
  AND trip_distance >= 0
),
reports AS (
    SELECT pickup_date, payment_type_name, moment, moment_no,
        count(*) AS trip_count, round(sum(total_amount), 2) AS total_revenue
    FROM labelled
    JOIN spans USING (file_id, delivered_at)
    JOIN moments ON delivered_at <= moment AND (replaced_at IS NULL OR moment < replaced_at)
    GROUP BY ALL
),
runs AS (
    SELECT *, moment_no - row_number() OVER (
        PARTITION BY pickup_date, payment_type_name, trip_count, total_revenue ORDER BY moment_no
    ) AS run
    FROM reports
)
SELECT
    pickup_date,
    payment_type_name,
    CAST(trip_count AS BIGINT) AS trip_count,
    total_revenue,
    min(r.moment) AS valid_from,
    any_value(next.moment) AS valid_to
FROM (SELECT *, max(moment_no) OVER (PARTITION BY pickup_date, payment_type_name, trip_count, total_revenue, run) AS last_no FROM runs) r
LEFT JOIN moments next ON next.moment_no = last_no + 1
GROUP BY pickup_date, payment_type_name, trip_count, total_revenue, run
