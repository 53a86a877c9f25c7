-- Item lines without a product id.
SELECT order_id, order_item_id AS item_number, product_id, seller_id,
       shipping_limit_date AS shipping_limit_at, price, freight_value AS freight
FROM order_lines
WHERE product_id IS NULL
