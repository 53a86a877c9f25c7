-- Rows, columns and NULL-holding columns of each source table.
SELECT "table", rows, cols, CASE WHEN null_columns = '' THEN '(none)' ELSE null_columns END AS null_columns
FROM (
SELECT 'shop_orders' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(8 AS BIGINT) AS cols,
       concat_ws(', ',
         CASE WHEN count_if(order_id IS NULL) > 0 THEN 'order_id' END,
         CASE WHEN count_if(customer_id IS NULL) > 0 THEN 'customer_id' END,
         CASE WHEN count_if(order_status IS NULL) > 0 THEN 'order_status' END,
         CASE WHEN count_if(order_purchase_timestamp IS NULL) > 0 THEN 'order_purchase_timestamp' END,
         CASE WHEN count_if(order_approved_at IS NULL) > 0 THEN 'order_approved_at' END,
         CASE WHEN count_if(order_delivered_carrier_date IS NULL) > 0 THEN 'order_delivered_carrier_date' END,
         CASE WHEN count_if(order_delivered_customer_date IS NULL) > 0 THEN 'order_delivered_customer_date' END,
         CASE WHEN count_if(order_estimated_delivery_date IS NULL) > 0 THEN 'order_estimated_delivery_date' END) AS null_columns
FROM shop_orders
UNION ALL
SELECT 'order_lines' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(7 AS BIGINT) AS cols,
       concat_ws(', ',
         CASE WHEN count_if(order_id IS NULL) > 0 THEN 'order_id' END,
         CASE WHEN count_if(order_item_id IS NULL) > 0 THEN 'order_item_id' END,
         CASE WHEN count_if(product_id IS NULL) > 0 THEN 'product_id' END,
         CASE WHEN count_if(seller_id IS NULL) > 0 THEN 'seller_id' END,
         CASE WHEN count_if(shipping_limit_date IS NULL) > 0 THEN 'shipping_limit_date' END,
         CASE WHEN count_if(price IS NULL) > 0 THEN 'price' END,
         CASE WHEN count_if(freight_value IS NULL) > 0 THEN 'freight_value' END) AS null_columns
FROM order_lines
UNION ALL
SELECT 'order_payments' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(5 AS BIGINT) AS cols,
       concat_ws(', ',
         CASE WHEN count_if(order_id IS NULL) > 0 THEN 'order_id' END,
         CASE WHEN count_if(payment_sequential IS NULL) > 0 THEN 'payment_sequential' END,
         CASE WHEN count_if(payment_type IS NULL) > 0 THEN 'payment_type' END,
         CASE WHEN count_if(payment_installments IS NULL) > 0 THEN 'payment_installments' END,
         CASE WHEN count_if(payment_value IS NULL) > 0 THEN 'payment_value' END) AS null_columns
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(7 AS BIGINT) AS cols,
       concat_ws(', ',
         CASE WHEN count_if(review_id IS NULL) > 0 THEN 'review_id' END,
         CASE WHEN count_if(order_id IS NULL) > 0 THEN 'order_id' END,
         CASE WHEN count_if(review_score IS NULL) > 0 THEN 'review_score' END,
         CASE WHEN count_if(review_comment_title IS NULL) > 0 THEN 'review_comment_title' END,
         CASE WHEN count_if(review_comment_message IS NULL) > 0 THEN 'review_comment_message' END,
         CASE WHEN count_if(review_creation_date IS NULL) > 0 THEN 'review_creation_date' END,
         CASE WHEN count_if(review_answer_timestamp IS NULL) > 0 THEN 'review_answer_timestamp' END) AS null_columns
FROM order_reviews
UNION ALL
SELECT 'buyers' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(5 AS BIGINT) AS cols,
       concat_ws(', ',
         CASE WHEN count_if(customer_id IS NULL) > 0 THEN 'customer_id' END,
         CASE WHEN count_if(customer_unique_id IS NULL) > 0 THEN 'customer_unique_id' END,
         CASE WHEN count_if(customer_zip_code_prefix IS NULL) > 0 THEN 'customer_zip_code_prefix' END,
         CASE WHEN count_if(customer_city IS NULL) > 0 THEN 'customer_city' END,
         CASE WHEN count_if(customer_state IS NULL) > 0 THEN 'customer_state' END) AS null_columns
FROM buyers
UNION ALL
SELECT 'products' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(6 AS BIGINT) AS cols,
       concat_ws(', ',
         CASE WHEN count_if(product_id IS NULL) > 0 THEN 'product_id' END,
         CASE WHEN count_if(product_category_name IS NULL) > 0 THEN 'product_category_name' END,
         CASE WHEN count_if(product_weight_g IS NULL) > 0 THEN 'product_weight_g' END,
         CASE WHEN count_if(product_length_cm IS NULL) > 0 THEN 'product_length_cm' END,
         CASE WHEN count_if(product_height_cm IS NULL) > 0 THEN 'product_height_cm' END,
         CASE WHEN count_if(product_width_cm IS NULL) > 0 THEN 'product_width_cm' END) AS null_columns
FROM products
UNION ALL
SELECT 'sellers' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(4 AS BIGINT) AS cols,
       concat_ws(', ',
         CASE WHEN count_if(seller_id IS NULL) > 0 THEN 'seller_id' END,
         CASE WHEN count_if(seller_zip_code_prefix IS NULL) > 0 THEN 'seller_zip_code_prefix' END,
         CASE WHEN count_if(seller_city IS NULL) > 0 THEN 'seller_city' END,
         CASE WHEN count_if(seller_state IS NULL) > 0 THEN 'seller_state' END) AS null_columns
FROM sellers
UNION ALL
SELECT 'category_names' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(2 AS BIGINT) AS cols,
       concat_ws(', ',
         CASE WHEN count_if(product_category_name IS NULL) > 0 THEN 'product_category_name' END,
         CASE WHEN count_if(product_category_name_english IS NULL) > 0 THEN 'product_category_name_english' END) AS null_columns
FROM category_names
)
