-- needs: mart=order_reconciliation
WITH sel AS (
  SELECT * FROM mart
  WHERE order_status IS NOT NULL AND recon_status IS NOT NULL AND dominant_payment_type IS NOT NULL
)
SELECT dominant_payment_type AS method, CAST(count(*) AS BIGINT) AS orders
FROM sel GROUP BY dominant_payment_type ORDER BY orders DESC, method
