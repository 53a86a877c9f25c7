-- needs: mart=order_reconciliation
-- Distinct non-NULL values per facet.
SELECT facet, value FROM (
  SELECT DISTINCT 1 AS r, 'order_status' AS facet, order_status AS value FROM mart WHERE order_status IS NOT NULL
  UNION ALL
  SELECT DISTINCT 2, 'recon_status', recon_status FROM mart WHERE recon_status IS NOT NULL
  UNION ALL
  SELECT DISTINCT 3, 'dominant_payment_type', dominant_payment_type FROM mart
  WHERE dominant_payment_type IS NOT NULL
) ORDER BY r, value
