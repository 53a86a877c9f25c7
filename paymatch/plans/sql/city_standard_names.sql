-- Names are compared pair by pair within a state; corrections are followed to the end.
WITH RECURSIVE records AS (
  SELECT customer_state AS state, customer_city AS city FROM (SELECT DISTINCT * FROM buyers)
  UNION ALL SELECT seller_state, seller_city FROM sellers
), spelled AS (
  SELECT state, city, count(*) AS records,
         trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS name
  FROM records WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
), plain AS (
  SELECT state, name, sum(records) AS weight FROM spelled GROUP BY ALL
), meant AS (
  SELECT a.state, a.name, arg_min(b.name, row(-b.weight, b.name)) AS better
  FROM plain AS a JOIN plain AS b ON a.state = b.state AND b.weight >= 20 * a.weight
  WHERE length(a.name) >= 6 AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1
  GROUP BY ALL
), followed AS (
  SELECT state, name, name AS reached, 0 AS step FROM plain
  UNION ALL
  SELECT f.state, f.name, m.better, step + 1 FROM followed AS f JOIN meant AS m ON f.state = m.state AND f.reached = m.name
), ended AS (
  SELECT state, name, arg_max(reached, step) AS standard_city FROM followed GROUP BY ALL
)
SELECT state, city, standard_city, records FROM spelled JOIN ended USING (state, name)
