-- Order ids on two or more header rows.
SELECT order_id, CAST(count(*) AS BIGINT) AS n
FROM shop_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
