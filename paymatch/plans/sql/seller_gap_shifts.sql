-- needs: allocated_lines=payment_allocation
-- Every split of every seller's months is tried; what it explains is compared as whole numbers.
WITH heads AS (
  SELECT order_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS month FROM shop_orders GROUP BY order_id
), sums AS (
  SELECT seller_id, month, coalesce(sum((allocated - line_value) * 100), 0)::HUGEINT AS gap
  FROM allocated_lines JOIN heads USING (order_id) WHERE allocated IS NOT NULL GROUP BY ALL
), months AS (
  SELECT seller_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM sums GROUP BY seller_id
), series AS (
  SELECT seller_id, month, coalesce(gap, 0)::HUGEINT AS gap FROM months LEFT JOIN sums USING (seller_id, month)
), splits AS (
  SELECT a.seller_id, a.month, count(*) FILTER (b.month < a.month) AS n1, count(*) FILTER (b.month >= a.month) AS n2,
         coalesce(sum(b.gap) FILTER (b.month < a.month), 0)::HUGEINT AS s1, sum(b.gap) FILTER (b.month >= a.month)::HUGEINT AS s2,
         (count(*) * sum(b.gap * b.gap) - sum(b.gap) * sum(b.gap))::HUGEINT AS spread
  FROM series AS a JOIN series AS b USING (seller_id) GROUP BY ALL
)
SELECT seller_id, strftime(month, '%Y-%m') AS shift_month, s1 / n1 / 100 AS mean_before, s2 / n2 / 100 AS mean_after,
       (s1 * n2 - s2 * n1)::DOUBLE * (s1 * n2 - s2 * n1) / (n1 * n2 * spread::DOUBLE) AS explained
FROM splits
WHERE n1 >= 3 AND n2 >= 3 AND spread > 0
QUALIFY row_number() OVER (PARTITION BY seller_id
                           ORDER BY (s1 * n2 - s2 * n1) * (s1 * n2 - s2 * n1) * 1000000 // (n1 * n2) DESC, month) = 1
