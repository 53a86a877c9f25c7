-- The exact number of distinct people per span of months.
WITH bought AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month
  FROM shop_orders JOIN buyers USING (customer_id) WHERE customer_unique_id IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM bought
)
SELECT strftime(f.month, '%Y-%m') AS from_month, strftime(t.month, '%Y-%m') AS to_month, count(DISTINCT person)::DOUBLE AS people
FROM months AS f JOIN months AS t ON f.month <= t.month
LEFT JOIN bought AS b ON b.month BETWEEN f.month AND t.month
GROUP BY f.month, t.month
