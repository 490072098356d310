-- Monthly price statistics per state and main product.
SELECT state, CAST(date_trunc('month', observed_on) AS DATE) AS month_start, product, count(*) AS observations,
       count(DISTINCT tax_id) AS outlets, count(DISTINCT locality_code) AS localities,
       q(list(price), 0.5) AS median, CAST(sum(price) AS DOUBLE) / count(*) AS mean,
       q(list(price), 0.1) AS p10, q(list(price), 0.9) AS p90, q(list(price), 0.9) - q(list(price), 0.1) AS spread
FROM eligible_o WHERE is_main GROUP BY ALL
