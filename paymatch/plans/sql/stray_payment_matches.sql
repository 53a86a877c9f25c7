-- needs: worth=order_values, paid=payment_totals
-- Payments of no known order, looked up among the orders that lack exactly their amount.
WITH lacking AS (
  SELECT w.order_id, w.order_value - coalesce(p.total_paid, 0) AS amount
  FROM worth AS w LEFT JOIN paid AS p ON p.order_id = w.order_id
  WHERE w.order_id IS NOT NULL AND w.order_value > coalesce(p.total_paid, 0)
), stray AS (
  SELECT order_id, payment_sequential, payment_type,
         (round(payment_value * 100)::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS payment_value
  FROM order_payments AS p
  WHERE NOT EXISTS (FROM shop_orders AS o WHERE o.order_id = p.order_id)
    AND NOT EXISTS (FROM order_lines AS l WHERE l.order_id = p.order_id)
)
SELECT s.*,
       (SELECT count(*) FROM lacking AS l WHERE l.amount = s.payment_value) AS candidates,
       CASE WHEN (SELECT count(*) FROM lacking AS l WHERE l.amount = s.payment_value) = 1
             AND (SELECT count(*) FROM stray AS t WHERE t.payment_value = s.payment_value) = 1
            THEN (SELECT min(order_id) FROM lacking AS l WHERE l.amount = s.payment_value) END AS matched_order_id
FROM stray AS s
