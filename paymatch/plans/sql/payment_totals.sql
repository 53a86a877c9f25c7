-- Each order's payments as one list, measured by list functions.
WITH ledger AS (
  SELECT order_id, list(payment_type) AS methods, list(round(payment_value * 100)::BIGINT) AS cents
  FROM order_payments
  GROUP BY ALL
)
SELECT order_id,
       len(methods)::BIGINT AS payment_row_count,
       list_unique(methods)::BIGINT AS distinct_payment_types,
       list_contains(methods, 'voucher') AS used_voucher,
       (list_sum(cents)::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS total_paid
FROM ledger
