-- Annual concentration recomputed from annual company volumes.
WITH v AS (SELECT CAST(year(month) AS INT) AS year, state, product, company, sum(volume_l) AS v
           FROM seller_volume_oracle WHERE volume_l > 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, state, product ORDER BY v DESC, company) AS rank,
             sum(v) OVER (PARTITION BY year, state, product) AS total FROM v)
SELECT year, state, product, CAST(round(max(total), 0) AS DECIMAL(31,0)) AS volume_l, count(*) AS companies,
       CAST(round(10000 * sum(v * v) / (max(total) * max(total)), 0) AS DOUBLE) AS hhi,
       CAST(round(100 * sum(v) FILTER (WHERE rank <= 3) / max(total), 2) AS DOUBLE) AS top3_share,
       max(company) FILTER (WHERE rank = 1) AS leader_company,
       CAST(round(100 * max(v) FILTER (WHERE rank = 1) / max(total), 2) AS DOUBLE) AS leader_share,
       CASE WHEN sum(v * v) * 10000 < max(total) * max(total) * 1500 THEN 'BAIXA_CONCENTRACAO'
            WHEN sum(v * v) * 10000 < max(total) * max(total) * 2500 THEN 'CONCENTRACAO_MODERADA'
            ELSE 'ALTA_CONCENTRACAO' END AS band
FROM r GROUP BY year, state, product
