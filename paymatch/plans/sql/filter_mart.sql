-- needs: mart=order_reconciliation
-- The default selection: all three facets set.
SELECT * FROM mart
WHERE order_status IS NOT NULL AND recon_status IS NOT NULL AND dominant_payment_type IS NOT NULL
