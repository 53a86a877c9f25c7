-- needs: history=customer_location_history
-- Each order with the latest stay that had begun when it was placed.
WITH placed AS (
  SELECT o.order_id, b.customer_unique_id, o.order_purchase_timestamp AS ordered_at
  FROM shop_orders AS o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM buyers) AS b USING (customer_id)
)
SELECT p.*, h.zip_code_prefix, h.city, h.state
FROM placed AS p ASOF LEFT JOIN history AS h
  ON p.customer_unique_id = h.customer_unique_id AND p.ordered_at >= h.valid_from
