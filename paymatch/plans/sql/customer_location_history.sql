-- Stays per person: number the changes of location, then take the first time of each number.
WITH placed AS (
  SELECT customer_unique_id, order_purchase_timestamp AS seen_at,
         arg_max(row(customer_zip_code_prefix, customer_city, customer_state), customer_id) AS place
  FROM buyers JOIN shop_orders USING (customer_id)
  WHERE customer_unique_id IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_unique_id ORDER BY seen_at) AS moved FROM placed
), numbered AS (
  SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_unique_id ORDER BY seen_at) AS stay FROM compared
), stays AS (
  SELECT customer_unique_id, stay, any_value(place) AS place, min(seen_at) AS valid_from
  FROM numbered
  GROUP BY customer_unique_id, stay
)
SELECT s.customer_unique_id, s.place[1] AS zip_code_prefix, s.place[2] AS city, s.place[3] AS state,
       s.valid_from, n.valid_from AS valid_to, n.valid_from IS NULL AS is_current
FROM stays AS s LEFT JOIN stays AS n ON n.customer_unique_id = s.customer_unique_id AND n.stay = s.stay + 1
