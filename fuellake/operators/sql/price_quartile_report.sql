-- Quartiles of the annual medians of sufficiently covered localities, per state, product and year.
-- relative_iqr is iqr / middle median rounded half away from zero to 4 places, in integer arithmetic.
WITH c AS (
  SELECT state, product, year, count(*) AS localities, min(median) AS lowest_median, max(median) AS highest_median,
         q(list(median), 0.25) AS q1, q(list(median), 0.5) AS q2, q(list(median), 0.75) AS q3
  FROM locality_year_o WHERE sufficient GROUP BY state, product, year),
r AS (SELECT *, CAST((q3 - q1) * 1000 AS HUGEINT) AS n, CAST(q2 * 1000 AS HUGEINT) AS d FROM c)
SELECT state, product, year, localities, lowest_median, q1, q2 AS median_of_medians, q3, highest_median,
       q3 - q1 AS iqr,
       CASE WHEN d <> 0 THEN CAST((2 * n * 10000 + d) // (2 * d) AS DOUBLE) / 10000 END AS relative_iqr
FROM r
