-- needs: dim_customers=dim_customers, dim_products=dim_products, int_order_payments=order_payments, int_order_values=order_values, mart=order_reconciliation
-- The 27 declared checks, one row each, in declaration order.
WITH results AS (
  SELECT 0 AS ordinal, 'stg_orders' AS model, 'order_id' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 1 AS ordinal, 'stg_orders' AS model, 'order_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 2 AS ordinal, 'stg_orders' AS model, 'customer_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM shop_orders WHERE customer_id IS NULL) AS failures
  UNION ALL
  SELECT 3 AS ordinal, 'stg_customers' AS model, 'customer_id' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 4 AS ordinal, 'stg_customers' AS model, 'customer_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM buyers WHERE customer_id IS NULL) AS failures
  UNION ALL
  SELECT 5 AS ordinal, 'stg_order_items' AS model, 'order_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM order_lines WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 6 AS ordinal, 'stg_order_items' AS model, 'order_id' AS "column", 'relationships' AS "check",
         (SELECT count(*) FROM order_lines AS c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)) AS failures
  UNION ALL
  SELECT 7 AS ordinal, 'stg_order_items' AS model, 'product_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM order_lines WHERE product_id IS NULL) AS failures
  UNION ALL
  SELECT 8 AS ordinal, 'stg_order_payments' AS model, 'order_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM order_payments WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 9 AS ordinal, 'stg_order_payments' AS model, 'order_id' AS "column", 'relationships' AS "check",
         (SELECT count(*) FROM order_payments AS c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)) AS failures
  UNION ALL
  SELECT 10 AS ordinal, 'stg_order_payments' AS model, 'payment_type' AS "column", 'accepted_values' AS "check",
         (SELECT count(DISTINCT payment_type) FROM order_payments WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) AS failures
  UNION ALL
  SELECT 11 AS ordinal, 'stg_order_reviews' AS model, 'review_score' AS "column", 'between' AS "check",
         (SELECT count(*) FROM order_reviews WHERE review_score < 1 OR review_score > 5) AS failures
  UNION ALL
  SELECT 12 AS ordinal, 'dim_customers' AS model, 'customer_unique_id' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT customer_unique_id FROM dim_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 13 AS ordinal, 'dim_customers' AS model, 'customer_unique_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM dim_customers WHERE customer_unique_id IS NULL) AS failures
  UNION ALL
  SELECT 14 AS ordinal, 'dim_products' AS model, 'product_id' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 15 AS ordinal, 'dim_products' AS model, 'product_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM dim_products WHERE product_id IS NULL) AS failures
  UNION ALL
  SELECT 16 AS ordinal, 'dim_products' AS model, 'category' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM dim_products WHERE category IS NULL) AS failures
  UNION ALL
  SELECT 17 AS ordinal, 'int_order_payments' AS model, 'order_id' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT order_id FROM int_order_payments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 18 AS ordinal, 'int_order_payments' AS model, 'order_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM int_order_payments WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 19 AS ordinal, 'int_order_payments' AS model, 'total_paid' AS "column", 'between' AS "check",
         (SELECT count(*) FROM int_order_payments WHERE total_paid < 0) AS failures
  UNION ALL
  SELECT 20 AS ordinal, 'int_order_values' AS model, 'order_id' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT order_id FROM int_order_values WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 21 AS ordinal, 'int_order_values' AS model, 'order_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM int_order_values WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 22 AS ordinal, 'int_order_values' AS model, 'order_value' AS "column", 'between' AS "check",
         (SELECT count(*) FROM int_order_values WHERE order_value < 0) AS failures
  UNION ALL
  SELECT 23 AS ordinal, 'fct_order_reconciliation' AS model, 'order_id' AS "column", 'unique' AS "check",
         (SELECT count(*) FROM (SELECT order_id FROM mart WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 24 AS ordinal, 'fct_order_reconciliation' AS model, 'order_id' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM mart WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 25 AS ordinal, 'fct_order_reconciliation' AS model, 'recon_status' AS "column", 'not_null' AS "check",
         (SELECT count(*) FROM mart WHERE recon_status IS NULL) AS failures
  UNION ALL
  SELECT 26 AS ordinal, 'fct_order_reconciliation' AS model, 'recon_status' AS "column", 'accepted_values' AS "check",
         (SELECT count(DISTINCT recon_status) FROM mart WHERE recon_status IS NOT NULL AND recon_status NOT IN ('reconciled', 'missing_items', 'missing_payment', 'overpaid_or_interest', 'underpaid', 'voucher_reduced')) AS failures
)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM results ORDER BY ordinal
