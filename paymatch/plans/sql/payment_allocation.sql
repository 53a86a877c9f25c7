-- Each line's share of its order's payments: whole cents first, then one more for those that lost most.
WITH valued AS (
  SELECT order_id, order_item_id AS item_number, product_id, seller_id,
         round(price * 100)::HUGEINT + round(freight_value * 100)::HUGEINT AS cents
  FROM order_lines
), received AS (
  SELECT order_id, sum(round(payment_value * 100)::HUGEINT)::HUGEINT AS paid
  FROM order_payments
  GROUP BY order_id
), weighed AS (
  SELECT v.*, r.paid, nullif((sum(v.cents) OVER (PARTITION BY v.order_id))::HUGEINT, 0) AS worth
  FROM valued AS v LEFT JOIN received AS r ON r.order_id = v.order_id
), measured AS (
  SELECT *, ((paid * cents * sign(worth)) % abs(worth) + abs(worth)) % abs(worth) AS lost FROM weighed
), floored AS (
  SELECT *, (paid * cents * sign(worth) - lost) // abs(worth) AS share FROM measured
), served AS (
  SELECT *, paid - sum(share) OVER (PARTITION BY order_id) AS spare,
         row_number() OVER (PARTITION BY order_id ORDER BY lost DESC NULLS LAST, item_number NULLS LAST,
                            product_id NULLS LAST, seller_id NULLS LAST, cents NULLS LAST) AS turn
  FROM floored
)
SELECT order_id, item_number, product_id, seller_id,
       (cents::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS line_value,
       ((share + CASE WHEN turn <= spare THEN 1 ELSE 0 END)::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS allocated
FROM served
