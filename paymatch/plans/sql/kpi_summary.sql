-- needs: mart=order_reconciliation
-- Headline figures of the default selection.
WITH sel AS (
  SELECT * FROM mart
  WHERE order_status IS NOT NULL AND recon_status IS NOT NULL AND dominant_payment_type IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(CASE WHEN recon_status = 'reconciled' THEN 1 ELSE 0 END) AS BIGINT) AS reconciled,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(sum(CASE WHEN recon_status = 'reconciled' THEN 1 ELSE 0 END) AS DOUBLE) / count(*)
       END AS reconciled_rate,
       CAST(sum(CASE WHEN recon_status = 'underpaid' THEN 1 ELSE 0 END) AS BIGINT) AS underpaid,
       CAST(coalesce(sum(CASE WHEN recon_status <> 'reconciled' THEN abs(paid_minus_value) END), 0)
            AS DECIMAL(28,2)) AS flagged_gap
FROM sel
