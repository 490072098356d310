-- Median price of unbranded stations against branded ones, per state, month and main product.
-- relative_gap is gap / branded median rounded half away from zero to 4 places, in integer arithmetic.
WITH s AS (
  SELECT state, CAST(date_trunc('month', observed_on) AS DATE) AS month_start, product, tax_id, price,
         clean(bandeira) = 'BANDEIRA BRANCA' AS unbranded
  FROM prices_o
  WHERE price_valid AND locality_matched AND product <> 'UNMAPPED' AND is_survivor
    AND coalesce(is_main, false) AND clean(bandeira) <> ''),
side AS (
  SELECT state, month_start, product, unbranded, count(*) AS observations,
         count(DISTINCT tax_id) AS outlets, q(list(price), 0.5) AS median
  FROM s GROUP BY state, month_start, product, unbranded),
w AS (
  SELECT state, month_start, product,
         max(observations) FILTER (WHERE unbranded) AS unbranded_observations,
         max(outlets) FILTER (WHERE unbranded) AS unbranded_outlets,
         max(median) FILTER (WHERE unbranded) AS unbranded_median,
         max(observations) FILTER (WHERE NOT unbranded) AS branded_observations,
         max(outlets) FILTER (WHERE NOT unbranded) AS branded_outlets,
         max(median) FILTER (WHERE NOT unbranded) AS branded_median
  FROM side GROUP BY state, month_start, product),
g AS (SELECT *, unbranded_median - branded_median AS gap,
             CAST((unbranded_median - branded_median) * 1000 AS HUGEINT) AS n,
             CAST(branded_median * 1000 AS HUGEINT) AS d FROM w)
SELECT state, month_start, product, unbranded_observations, unbranded_outlets, unbranded_median,
       branded_observations, branded_outlets, branded_median, gap,
       CASE WHEN d <> 0 THEN sign(n) * CAST((2 * abs(n) * 10000 + d) // (2 * d) AS DOUBLE) / 10000 END AS relative_gap
FROM g
