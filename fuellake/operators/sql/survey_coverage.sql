-- Localities with sales, with price and publishable per state, year and main product.
SELECT state, year, product, count(*) FILTER (WHERE has_sales) AS with_sales, count(*) FILTER (WHERE has_price) AS with_price,
       count(*) FILTER (WHERE publishable) AS publishable, count(*) FILTER (WHERE has_price) > 0 AS any_price,
       count(*) FILTER (WHERE publishable) > 0 AS any_publishable,
       CASE WHEN count(*) FILTER (WHERE has_sales) <> 0
            THEN 100.0 * count(*) FILTER (WHERE has_price) / count(*) FILTER (WHERE has_sales) END AS coverage_pct
FROM locality_mart_o GROUP BY state, year, product
