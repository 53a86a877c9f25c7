-- Every order's balance at every month end, added up.
WITH heads AS (
  SELECT order_id, min(order_purchase_timestamp) AS placed_at, bool_or(order_status IN ('canceled', 'unavailable')) AS void
  FROM shop_orders GROUP BY order_id
), worth AS (
  SELECT order_id, sum(round(price * 100) + round(freight_value * 100))::HUGEINT AS cents FROM order_lines GROUP BY order_id
), bookings AS (
  SELECT order_id, date_trunc('month', placed_at)::DATE AS month, CASE WHEN void THEN 0 ELSE coalesce(cents, 0) END AS ordered, 0 AS received
  FROM heads LEFT JOIN worth USING (order_id)
  UNION ALL
  SELECT h.order_id, date_trunc('month', received_at)::DATE, 0, round(amount * 100)::HUGEINT
  FROM (SELECT DISTINCT ON (receipt_id) * FROM receipts) AS r
  JOIN heads AS h ON h.order_id = replace(replace(lower(reference), ' ', ''), '-', '')
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM bookings
), balances AS (
  SELECT m.month, order_id, sum(ordered - received) AS balance
  FROM months AS m JOIN bookings AS b ON b.month <= m.month GROUP BY ALL
), open AS (
  SELECT month, sum(greatest(balance, 0)) AS receivable, sum(greatest(-balance, 0)) AS owed_back, count(*) FILTER (balance > 0) AS open_orders
  FROM balances GROUP BY month
), moved AS (
  SELECT month, sum(ordered) AS ordered, sum(received) AS received FROM bookings GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS month,
       (coalesce(ordered, 0)::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS ordered, (coalesce(received, 0)::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS received,
       (receivable::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS receivable, (owed_back::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS owed_back, open_orders
FROM open LEFT JOIN moved USING (month)
