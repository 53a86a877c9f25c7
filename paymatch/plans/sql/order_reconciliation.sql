-- needs: balances=reconcile_balances
-- The reconciliation mart: balances plus the first-match status.
SELECT *,
       CASE
         WHEN total_paid IS NULL THEN 'missing_payment'
         WHEN order_value IS NULL THEN 'missing_items'
         WHEN abs(paid_minus_value) <= 0.01 THEN 'reconciled'
         WHEN used_voucher AND paid_minus_value < 0 THEN 'voucher_reduced'
         WHEN paid_minus_value > 0 THEN 'overpaid_or_interest'
         ELSE 'underpaid'
       END AS recon_status
FROM balances
