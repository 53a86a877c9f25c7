-- needs: mart=order_reconciliation
-- Rows and share per status over the whole mart.
SELECT recon_status AS status, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM mart) AS share
FROM mart GROUP BY recon_status ORDER BY orders DESC, status
