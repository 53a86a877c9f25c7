-- needs: worth=order_values, paid=order_payments
-- Both sides stacked by column name, then folded to one row per known order id.
WITH stacked AS (
  SELECT order_id, item_count, order_value FROM worth
  UNION ALL BY NAME
  SELECT * FROM paid
), folded AS (
  SELECT order_id, any_value(COLUMNS(* EXCLUDE order_id)) FROM stacked WHERE order_id IS NOT NULL GROUP BY order_id
  UNION ALL
  SELECT * FROM stacked WHERE order_id IS NULL
)
SELECT f.order_id, h.order_status, h.order_purchase_timestamp AS ordered_at,
       strftime(h.order_purchase_timestamp, '%Y-%m') AS order_month,
       f.order_value, f.item_count, f.total_paid, f.payment_row_count, f.used_voucher, f.dominant_payment_type,
       (ifnull(f.total_paid, 0) - ifnull(f.order_value, 0))::DECIMAL(18,2) AS paid_minus_value
FROM folded AS f LEFT JOIN shop_orders AS h USING (order_id)
