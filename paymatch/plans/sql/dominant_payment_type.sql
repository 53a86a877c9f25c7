-- Per order: the method with the largest summed value, ties to the first name.
WITH per_method AS (
  SELECT order_id, payment_type,
         sum(CAST(round(payment_value * 100) AS BIGINT)) AS s
  FROM order_payments
  GROUP BY order_id, payment_type
), ranked AS (
  SELECT order_id, payment_type,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY s DESC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM per_method
)
SELECT order_id, payment_type AS dominant_payment_type
FROM ranked
WHERE rn = 1
