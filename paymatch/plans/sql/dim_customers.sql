-- One row per person: location of the record with the smallest customer_id.
WITH ranked AS (
  SELECT customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
         customer_city AS city, customer_state AS state,
         row_number() OVER (PARTITION BY customer_unique_id
                            ORDER BY customer_id ASC NULLS LAST,
                                     customer_zip_code_prefix ASC NULLS FIRST,
                                     customer_city ASC NULLS FIRST,
                                     customer_state ASC NULLS FIRST) AS rn
  FROM buyers
)
SELECT customer_unique_id, zip_code_prefix, city, state FROM ranked WHERE rn = 1
