-- Rows of the landed green file removed by each base and curated rule (first failing rule).
WITH judged AS (
    SELECT CASE
        WHEN lpep_pickup_datetime IS NULL THEN 'missing_pickup'
        WHEN lpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
        WHEN total_amount IS NULL THEN 'missing_total'
        WHEN CAST(lpep_pickup_datetime AS DATE) IS NULL THEN 'missing_pickup_date'
        WHEN total_amount < 0 THEN 'negative_total'
        WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'bad_distance'
    END AS rule
    FROM green_trips
),
rules(position, layer, rule) AS (
    VALUES (1, 'base', 'missing_pickup'), (2, 'base', 'missing_dropoff'), (3, 'base', 'missing_total'),
           (4, 'curated', 'missing_pickup_date'), (5, 'curated', 'negative_total'), (6, 'curated', 'bad_distance')
)
SELECT r.layer, r.rule, CAST(count(j.rule) AS BIGINT) AS rows_dropped
FROM rules r LEFT JOIN judged j ON j.rule = r.rule
GROUP BY r.position, r.layer, r.rule
ORDER BY r.position
