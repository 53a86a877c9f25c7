-- needs: mart=order_reconciliation
-- Open breaks per status and age bucket, aged to the latest purchase in the mart.
WITH now AS (
  SELECT CAST(max(ordered_at) AS DATE) AS d FROM mart
), aged AS (
  SELECT m.recon_status, m.paid_minus_value, m.ordered_at,
         date_diff('day', CAST(m.ordered_at AS DATE), now.d) AS age
  FROM mart AS m, now
  WHERE m.recon_status <> 'reconciled'
), bucketed AS (
  SELECT *,
         CASE WHEN age IS NULL THEN 'unknown'
              WHEN age <= 7 THEN '0-7 days'
              WHEN age <= 30 THEN '8-30 days'
              WHEN age <= 90 THEN '31-90 days'
              WHEN age <= 180 THEN '91-180 days'
              ELSE 'over 180 days' END AS age_bucket,
         CASE WHEN age IS NULL THEN 5
              WHEN age <= 7 THEN 0 WHEN age <= 30 THEN 1 WHEN age <= 90 THEN 2
              WHEN age <= 180 THEN 3 ELSE 4 END AS r
  FROM aged
)
SELECT recon_status AS status, age_bucket, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(abs(paid_minus_value)) AS DECIMAL(28,2)) AS abs_gap,
       min(ordered_at) AS oldest_ordered_at
FROM bucketed
GROUP BY recon_status, age_bucket, r
ORDER BY status, r DESC
