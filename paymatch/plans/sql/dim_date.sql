-- Every day from the first to the last purchase date.
WITH span AS (
  SELECT CAST(min(order_purchase_timestamp) AS DATE) AS lo,
         CAST(max(order_purchase_timestamp) AS DATE) AS hi
  FROM shop_orders
), days AS (
  SELECT CAST(d AS DATE) AS date
  FROM span, range(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP) + INTERVAL 1 DAY,
                   INTERVAL 1 DAY) AS t(d)
)
SELECT date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) AS INTEGER) AS iso_weekday,
       strftime(date, '%Y-%m') AS order_month
FROM days
