-- Weekly price statistics per locality and product, with lower quantiles.
SELECT locality_code, state, product, year, week_start, week, count(*) AS observations, count(DISTINCT tax_id) AS outlets,
       q(list(price), 0.5) AS median, CAST(sum(price) AS DOUBLE) / count(*) AS mean,
       q(list(price), 0.1) AS p10, q(list(price), 0.9) AS p90, min(price) AS min, max(price) AS max,
       stddev_pop(CAST(price AS DOUBLE)) AS std_pop,
       q(list(price), 0.9) - q(list(price), 0.1) AS spread_p90_p10, max(price) - min(price) AS value_range
FROM eligible_o GROUP BY locality_code, state, product, year, week_start, week
