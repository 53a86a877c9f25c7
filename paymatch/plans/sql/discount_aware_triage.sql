-- needs: mart=order_reconciliation
-- The mart with voucher value, most instalments and the finer status.
WITH why AS (
  SELECT order_id,
         coalesce(sum(CASE WHEN payment_type = 'voucher'
                           THEN CAST(round(payment_value * 100) AS BIGINT) END), 0) AS voucher_cents,
         max(payment_installments) AS max_installments
  FROM order_payments GROUP BY order_id
)
SELECT m.*,
       CAST(CAST(w.voucher_cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS voucher_paid,
       CAST(w.max_installments AS BIGINT) AS max_installments,
       CASE
         WHEN m.recon_status = 'voucher_reduced' THEN
           CASE WHEN -CAST(round(m.paid_minus_value * 100) AS BIGINT) <= w.voucher_cents
                THEN 'voucher_covered' ELSE 'voucher_exceeded' END
         WHEN m.recon_status = 'overpaid_or_interest' THEN
           CASE WHEN w.max_installments > 1 THEN 'instalment_interest' ELSE 'overpaid' END
         ELSE m.recon_status
       END AS refined_status
FROM mart AS m
LEFT JOIN why AS w
  ON m.order_id IS NOT DISTINCT FROM w.order_id AND m.payment_row_count IS NOT NULL
