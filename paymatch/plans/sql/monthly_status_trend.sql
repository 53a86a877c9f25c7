-- needs: mart=order_reconciliation
-- Rows per order month and status, with the share of the month.
SELECT order_month, recon_status AS status, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY order_month) AS share
FROM mart
GROUP BY order_month, recon_status
ORDER BY order_month NULLS LAST, orders DESC, status
