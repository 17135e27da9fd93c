-- Lineitem revenue per ship day and return flag (without the run's time stamp).
SELECT
    CAST(l_shipdate AS DATE) AS ship_date,
    l_returnflag,
    CAST(count(*) AS BIGINT) AS line_count,
    sum(l_quantity) AS total_quantity,
    sum(l_extendedprice) AS total_revenue,
    avg(l_extendedprice) AS average_price
FROM lineitem
WHERE l_shipdate IS NOT NULL
  AND l_extendedprice IS NOT NULL
  AND l_extendedprice >= 0
  AND l_quantity >= 0
GROUP BY 1, 2
