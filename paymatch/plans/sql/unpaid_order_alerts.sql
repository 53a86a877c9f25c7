-- Orders without a receipt up to three days after their purchase, once a later receipt was seen.
WITH due AS (
  SELECT order_id, min(order_purchase_timestamp) AS ordered_at, min(order_purchase_timestamp) + INTERVAL 72 HOUR AS due_at
  FROM shop_orders GROUP BY order_id
), first AS (
  SELECT replace(replace(lower(reference), ' ', ''), '-', '') AS order_id, min(received_at) AS first_received_at
  FROM receipts WHERE amount > 0 GROUP BY 1
)
SELECT d.order_id, ordered_at, due_at, first_received_at
FROM due AS d LEFT JOIN first USING (order_id)
WHERE due_at < (SELECT max(received_at) FROM receipts) AND NOT coalesce(first_received_at <= due_at, false)
