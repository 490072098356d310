-- Top ten companies per market and month by positive volume.
WITH v AS (SELECT month, state, product, company, company_group, sum(volume_l) AS volume
           FROM seller_volume_oracle WHERE volume_l > 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month, state, product ORDER BY volume DESC, company) AS rank,
             sum(volume) OVER (PARTITION BY month, state, product) AS total FROM v)
SELECT month, state, product, CAST(rank AS INT) AS rank, company, company_group, CAST(round(volume, 0) AS DECIMAL(31,0)) AS volume_l,
       CAST(round(100 * volume / total, 3) AS DOUBLE) AS share
FROM r WHERE rank <= 10
