-- Changes per order key: the order row plus each of its line items (DuckDB).
SELECT 'order_' || CAST(k AS VARCHAR) AS key, count(*) AS events
FROM (SELECT o_orderkey AS k FROM orders UNION ALL SELECT l_orderkey FROM lineitem)
GROUP BY 1
