-- needs: mart=order_reconciliation, product_names=dim_products
-- All sixteen choices of attributes, counted in full before any is left out.
WITH broken AS (
  SELECT order_id, max((recon_status <> 'reconciled')::INT) AS broken, any_value(dominant_payment_type) AS method
  FROM mart WHERE order_id IN (SELECT order_id FROM order_lines) GROUP BY order_id
), facts AS (
  SELECT DISTINCT l.order_id, p.category, s.seller_state, b.customer_state, m.method, m.broken
  FROM order_lines AS l JOIN broken AS m ON m.order_id = l.order_id
  LEFT JOIN product_names AS p ON p.product_id = l.product_id LEFT JOIN sellers AS s ON s.seller_id = l.seller_id
  LEFT JOIN (SELECT order_id, customer_state FROM shop_orders JOIN buyers USING (customer_id)) AS b ON b.order_id = l.order_id
), masked AS (
  SELECT DISTINCT order_id, broken, mask, CASE WHEN mask & 1 > 0 THEN category END AS category, CASE WHEN mask & 2 > 0 THEN seller_state END AS seller_state,
         CASE WHEN mask & 4 > 0 THEN customer_state END AS customer_state, CASE WHEN mask & 8 > 0 THEN method END AS dominant_payment_type
  FROM facts CROSS JOIN (SELECT unnest(range(16)) AS mask)
  WHERE (mask & 1 = 0 OR category IS NOT NULL) AND (mask & 2 = 0 OR seller_state IS NOT NULL)
    AND (mask & 4 = 0 OR customer_state IS NOT NULL) AND (mask & 8 = 0 OR method IS NOT NULL)
), counted AS (
  SELECT mask, category, seller_state, customer_state, dominant_payment_type, count(*) AS orders, sum(broken)::BIGINT AS broken FROM masked GROUP BY ALL
)
SELECT category, seller_state, customer_state, dominant_payment_type, orders, broken, broken / orders AS break_rate
FROM counted AS c
WHERE mask > 0 AND orders >= 100 AND NOT EXISTS (
  FROM counted AS o
  WHERE (o.mask = 0 OR (o.mask & c.mask = o.mask AND bit_count(c.mask) = bit_count(o.mask) + 1))
    AND (o.mask & 1 = 0 OR o.category = c.category) AND (o.mask & 2 = 0 OR o.seller_state = c.seller_state)
    AND (o.mask & 4 = 0 OR o.customer_state = c.customer_state) AND (o.mask & 8 = 0 OR o.dominant_payment_type = c.dominant_payment_type)
    AND c.broken * o.orders <= o.broken * c.orders)
