SELECT order_id, payment_sequential AS payment_number, payment_type,
       payment_installments AS installments, payment_value
FROM order_payments
