-- needs: dim_customers=dim_customers, dim_products=dim_products, int_order_payments=order_payments, int_order_values=order_values
-- Row count of each staging and silver model.
SELECT 'stg_orders' AS view, 'bronze' AS layer, CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS rows
UNION ALL
SELECT 'stg_customers' AS view, 'bronze' AS layer, CAST((SELECT count(*) FROM buyers) AS BIGINT) AS rows
UNION ALL
SELECT 'stg_order_items' AS view, 'bronze' AS layer, CAST((SELECT count(*) FROM order_lines) AS BIGINT) AS rows
UNION ALL
SELECT 'stg_order_payments' AS view, 'bronze' AS layer, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS rows
UNION ALL
SELECT 'stg_order_reviews' AS view, 'bronze' AS layer, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS rows
UNION ALL
SELECT 'stg_products' AS view, 'bronze' AS layer, CAST((SELECT count(*) FROM products) AS BIGINT) AS rows
UNION ALL
SELECT 'stg_sellers' AS view, 'bronze' AS layer, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS rows
UNION ALL
SELECT 'stg_category_translation' AS view, 'bronze' AS layer, CAST((SELECT count(*) FROM category_names) AS BIGINT) AS rows
UNION ALL
SELECT 'dim_customers' AS view, 'silver' AS layer, CAST((SELECT count(*) FROM dim_customers) AS BIGINT) AS rows
UNION ALL
SELECT 'dim_products' AS view, 'silver' AS layer, CAST((SELECT count(*) FROM dim_products) AS BIGINT) AS rows
UNION ALL
SELECT 'int_order_values' AS view, 'silver' AS layer, CAST((SELECT count(*) FROM int_order_values) AS BIGINT) AS rows
UNION ALL
SELECT 'int_order_payments' AS view, 'silver' AS layer, CAST((SELECT count(*) FROM int_order_payments) AS BIGINT) AS rows
