-- Eligible observations with their cell's interquartile fences.
WITH f AS (
  SELECT locality_code, product, year, q(list(price), 0.25) AS p25, q(list(price), 0.75) AS p75
  FROM eligible_o GROUP BY locality_code, product, year)
SELECT e.tax_id, e.label, e.observed_on, e.locality_code, e.product, e.year, e.price,
       CAST(f.p25 AS DOUBLE) AS p25, CAST(f.p75 AS DOUBLE) AS p75, CAST(f.p75 - f.p25 AS DOUBLE) AS iqr,
       CAST(f.p25 - 1.5 * (f.p75 - f.p25) AS DOUBLE) AS lower, CAST(f.p75 + 1.5 * (f.p75 - f.p25) AS DOUBLE) AS upper,
       e.price < f.p25 - 1.5 * (f.p75 - f.p25) OR e.price > f.p75 + 1.5 * (f.p75 - f.p25) AS is_outlier
FROM eligible_o e JOIN f USING (locality_code, product, year)
