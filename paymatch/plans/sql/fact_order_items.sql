-- Each line with its header, product category and seller state.
WITH dim_products AS (
  SELECT p.product_id,
         coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM products AS p
  LEFT JOIN category_names AS t ON p.product_category_name = t.product_category_name
)
SELECT l.order_id, l.order_item_id AS item_number, l.product_id, l.seller_id,
       o.order_status, o.order_purchase_timestamp AS ordered_at,
       CAST(o.order_purchase_timestamp AS DATE) AS order_date,
       d.category, s.seller_state,
       CAST(CAST(CAST(round(l.price * 100) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS price,
       CAST(CAST(CAST(round(l.freight_value * 100) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS freight
FROM order_lines AS l
LEFT JOIN shop_orders AS o ON l.order_id = o.order_id
LEFT JOIN dim_products AS d ON l.product_id = d.product_id
LEFT JOIN sellers AS s ON l.seller_id = s.seller_id
