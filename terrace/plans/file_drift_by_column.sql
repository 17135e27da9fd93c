-- Per landed copy of a daily file and column: half the sum of the differences between its values' shares and those of the week before.
WITH long AS (
    SELECT file_id, delivered_at, unnest([
        {'name': 'pickup_hour', 'value': CAST(hour(tpep_pickup_datetime) AS VARCHAR)},
        {'name': 'VendorID', 'value': CAST(VendorID AS VARCHAR)},
        {'name': 'passenger_count', 'value': CAST(passenger_count AS VARCHAR)},
        {'name': 'RatecodeID', 'value': CAST(RatecodeID AS VARCHAR)},
        {'name': 'store_and_fwd_flag', 'value': store_and_fwd_flag},
        {'name': 'PULocationID', 'value': CAST(PULocationID AS VARCHAR)},
        {'name': 'DOLocationID', 'value': CAST(DOLocationID AS VARCHAR)},
        {'name': 'payment_type', 'value': CAST(payment_type AS VARCHAR)}
    ], recursive := true)
    FROM trip_deliveries
),
counts AS (
    SELECT file_id, delivered_at, name, value, count(*) AS n FROM long GROUP BY ALL
),
copies AS (
    SELECT file_id, delivered_at, name, sum(n) AS row_count FROM counts GROUP BY ALL
),
earlier AS (
    SELECT c.file_id, c.delivered_at, c.name, e.value, sum(e.n) AS n
    FROM copies c JOIN counts e
      ON e.name = c.name AND e.delivered_at < c.delivered_at AND e.delivered_at >= c.delivered_at - INTERVAL 7 DAY
    GROUP BY ALL
),
totals AS (
    SELECT c.*, coalesce((SELECT sum(n) FROM earlier e WHERE e.file_id = c.file_id AND e.delivered_at = c.delivered_at AND e.name = c.name), 0) AS earlier_rows
    FROM copies c
),
both_sides AS (
    SELECT file_id, delivered_at, name, value, n AS own, 0 AS before FROM counts
    UNION ALL
    SELECT file_id, delivered_at, name, value, 0, n FROM earlier
),
values_of_both AS (
    SELECT file_id, delivered_at, name, value, sum(own) AS own, sum(before) AS before FROM both_sides GROUP BY ALL
)
SELECT
    t.file_id,
    t.delivered_at,
    t.name AS column_name,
    CAST(t.row_count AS BIGINT) AS row_count,
    CAST(t.earlier_rows AS BIGINT) AS earlier_rows,
    CASE WHEN t.earlier_rows > 0 THEN sum(abs(v.own / t.row_count - v.before / t.earlier_rows)) / 2 END AS drift
FROM totals t JOIN values_of_both v USING (file_id, delivered_at, name)
GROUP BY t.file_id, t.delivered_at, t.name, t.row_count, t.earlier_rows
