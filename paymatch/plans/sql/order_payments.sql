-- needs: totals=payment_totals, tops=dominant_payment_type
-- Payment totals beside the dominant method; the NULL order id matches no method.
SELECT * FROM totals LEFT JOIN tops USING (order_id)
