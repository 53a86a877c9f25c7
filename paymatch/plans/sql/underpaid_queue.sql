-- needs: mart=order_reconciliation
WITH sel AS (
  SELECT * FROM mart
  WHERE order_status IS NOT NULL AND recon_status IS NOT NULL AND dominant_payment_type IS NOT NULL
)
SELECT order_id, order_status, dominant_payment_type, order_value, total_paid, paid_minus_value
FROM sel WHERE recon_status = 'underpaid'
ORDER BY paid_minus_value, order_id
