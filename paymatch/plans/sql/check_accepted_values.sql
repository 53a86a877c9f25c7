-- Payment types outside the five known methods.
SELECT payment_type, CAST(count(*) AS BIGINT) AS n
FROM order_payments
WHERE payment_type IS NOT NULL
  AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY payment_type
