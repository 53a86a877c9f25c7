-- Payments whose non-NULL order id has no header.
SELECT p.order_id, p.payment_sequential AS payment_number, p.payment_type,
       p.payment_installments AS installments, p.payment_value
FROM order_payments AS p
WHERE p.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders AS o WHERE o.order_id = p.order_id)
