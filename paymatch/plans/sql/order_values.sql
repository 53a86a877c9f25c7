-- Per order: line count and exact cent sums, back to decimal(18,2).
WITH lines AS (
  SELECT order_id,
         CAST(round(price * 100) AS BIGINT) AS p,
         CAST(round(freight_value * 100) AS BIGINT) AS f
  FROM order_lines
)
SELECT order_id,
       CAST(count(*) AS BIGINT) AS item_count,
       CAST(CAST(sum(p) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS items_price,
       CAST(CAST(sum(f) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS items_freight,
       CAST(CAST(sum(p + f) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS order_value
FROM lines
GROUP BY order_id
