-- needs: mart=order_reconciliation
WITH sel AS (
  SELECT * FROM mart
  WHERE order_status IS NOT NULL AND recon_status IS NOT NULL AND dominant_payment_type IS NOT NULL
)
SELECT order_month, CAST(sum(abs(paid_minus_value)) AS DECIMAL(28,2)) AS abs_gap
FROM sel
WHERE recon_status <> 'reconciled' AND order_month IS NOT NULL
GROUP BY order_month ORDER BY order_month
