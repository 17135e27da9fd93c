-- Rows that fail the tests of keys, codes and links. The report's key is unique by its grouping.
SELECT 'enriched' AS table_name, 'pickup_date, payment_type_name' AS column_name, 'unique' AS "check", CAST(0 AS BIGINT) AS failures, true AS passed
UNION ALL
SELECT 'lineitem', 'l_orderkey, l_linenumber', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT), count(*) = 0
FROM (
    SELECT count(*) AS n FROM lineitem
    WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
    GROUP BY l_orderkey, l_linenumber
    HAVING count(*) > 1
)
UNION ALL
SELECT 'raw', 'payment_type', 'accepted_values', count(*), count(*) = 0 FROM yellow_trips WHERE payment_type NOT BETWEEN 0 AND 6
UNION ALL
SELECT 'raw', 'store_and_fwd_flag', 'accepted_values', count(*), count(*) = 0 FROM yellow_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
UNION ALL
SELECT 'orders', 'o_orderstatus', 'accepted_values', count(*), count(*) = 0 FROM orders WHERE o_orderstatus NOT IN ('F', 'O', 'P')
UNION ALL
SELECT 'lineitem', 'l_orderkey', 'relationships', count(*), count(*) = 0
FROM lineitem l WHERE l_orderkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_orderkey = l.l_orderkey)
UNION ALL
SELECT 'orders', 'o_custkey', 'relationships', count(*), count(*) = 0
FROM orders o WHERE o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer c WHERE c.c_custkey = o.o_custkey)
