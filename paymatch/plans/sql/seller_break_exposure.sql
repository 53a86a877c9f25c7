-- needs: mart=order_reconciliation
-- Per seller: lines, orders (NULL id as one), orders with breaks, value of lines in them.
WITH status AS (
  SELECT DISTINCT order_id, recon_status FROM mart WHERE item_count IS NOT NULL
), lines AS (
  SELECT l.seller_id, l.order_id,
         CAST(round(l.price * 100) AS BIGINT) + CAST(round(l.freight_value * 100) AS BIGINT) AS cents,
         s.recon_status <> 'reconciled' AS broken
  FROM order_lines AS l
  LEFT JOIN status AS s ON l.order_id IS NOT DISTINCT FROM s.order_id
), per_order AS (
  SELECT seller_id, order_id, count(*) AS lines, bool_or(broken) AS broken,
         sum(CASE WHEN broken THEN cents END) AS cents
  FROM lines GROUP BY seller_id, order_id
)
SELECT seller_id,
       CAST(sum(lines) AS BIGINT) AS lines,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(CASE WHEN broken THEN 1 END) AS BIGINT) AS break_orders,
       CAST(CAST(coalesce(sum(cents), 0) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS break_value
FROM per_order GROUP BY seller_id
ORDER BY break_value DESC, seller_id
