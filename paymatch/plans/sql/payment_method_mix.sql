-- Per recorded payment method: rows, orders (NULL id as one), exact value, mean
-- instalments and share of all value.
WITH p AS (
  SELECT payment_type, order_id, payment_installments,
         CAST(round(payment_value * 100) AS BIGINT) AS cents
  FROM order_payments
), per_type AS (
  SELECT payment_type AS method,
         CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders,
         sum(cents) AS cents,
         avg(payment_installments) AS mean_installments
  FROM p GROUP BY payment_type
)
SELECT method, rows, orders,
       CAST(CAST(cents AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS total_paid,
       mean_installments,
       CAST(cents AS DOUBLE) / sum(cents) OVER () AS value_share
FROM per_type
ORDER BY rows DESC, method NULLS LAST
