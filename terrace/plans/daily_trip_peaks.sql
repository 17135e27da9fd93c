-- Per calendar day the most yellow trips underway at one moment, and the earliest such moment.
-- Each trip is cut at midnights; the number underway can only be highest where some part begins.
WITH trips AS (
    SELECT tpep_pickup_datetime AS begun, tpep_dropoff_datetime AS ended
    FROM yellow_trips
    WHERE tpep_pickup_datetime < tpep_dropoff_datetime
      AND total_amount >= 0
      AND trip_distance >= 0
),
parts AS (
    SELECT CAST(day AS DATE) AS day, greatest(begun, day) AS begun, least(ended, day + INTERVAL 1 DAY) AS ended
    FROM (SELECT *, unnest(generate_series(date_trunc('day', begun), ended, INTERVAL 1 DAY)) AS day FROM trips)
    WHERE ended > day
),
moments AS (
    SELECT DISTINCT day, begun AS moment FROM parts
),
underway AS (
    SELECT m.day, m.moment, count(*) AS trips
    FROM moments m JOIN parts p ON p.day = m.day AND p.begun <= m.moment AND p.ended > m.moment
    GROUP BY ALL
)
SELECT day, CAST(max(trips) AS BIGINT) AS peak_trips, arg_min(moment, (-trips, moment)) AS peak_at
FROM underway
GROUP BY day
