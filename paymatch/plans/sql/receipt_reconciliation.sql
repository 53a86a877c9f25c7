-- Recorded payments against receipts, by reference and else by amount and time.
WITH paid AS (
  SELECT order_id, sum(round(payment_value * 100))::BIGINT AS cents FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
), known AS (
  SELECT order_id FROM paid UNION SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
), named AS (
  SELECT receipt_id, received_at, round(amount * 100)::BIGINT AS cents, k.order_id
  FROM (SELECT DISTINCT ON (receipt_id) * FROM receipts) AS r
  LEFT JOIN known AS k ON k.order_id = replace(replace(lower(reference), ' ', ''), '-', '')
), lacking AS (
  SELECT k.order_id, coalesce(p.cents, 0) - coalesce(got, 0) AS open
  FROM known AS k LEFT JOIN paid AS p USING (order_id)
  LEFT JOIN (SELECT order_id, sum(cents) AS got FROM named GROUP BY order_id) AS n USING (order_id)
), fits AS (
  SELECT DISTINCT receipt_id, l.order_id
  FROM named AS n, lacking AS l JOIN shop_orders AS o ON o.order_id = l.order_id
  WHERE n.order_id IS NULL AND open > 0 AND n.cents <= open AND 100 * n.cents >= 98 * open
    AND received_at BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 72 HOUR
), fitting AS (
  SELECT * FROM fits
  QUALIFY count(*) OVER (PARTITION BY receipt_id) = 1 AND count(*) OVER (PARTITION BY order_id) = 1
), assigned AS (
  SELECT n.cents, coalesce(n.order_id, f.order_id) AS order_id, f.order_id IS NOT NULL AS fitted
  FROM named AS n LEFT JOIN fitting AS f USING (receipt_id)
), got AS (
  SELECT order_id, sum(cents) AS cents, count(*) AS receipts, count(*) FILTER (fitted) AS by_amount FROM assigned GROUP BY order_id
)
SELECT coalesce(p.order_id, g.order_id) AS order_id, (p.cents::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS total_paid,
       (coalesce(g.cents, 0)::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS received, coalesce(receipts, 0) AS receipts, coalesce(by_amount, 0) AS by_amount,
       ((coalesce(g.cents, 0) - coalesce(p.cents, 0))::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS difference
FROM paid AS p FULL JOIN got AS g ON p.order_id = g.order_id
