-- Concentration of each (month, state, product) market from positive seller balances.
WITH pos AS (
  SELECT *, sum(volume_l) OVER (PARTITION BY month, state, product) AS total,
         row_number() OVER (PARTITION BY month, state, product ORDER BY volume_l DESC, seller_key) AS rank
  FROM seller_volume_oracle WHERE volume_l > 0
)
SELECT month, state, product, count(*) AS sellers,
       10000.0 * CAST(sum(volume_l * volume_l) AS DOUBLE) / (CAST(max(total) AS DOUBLE) * CAST(max(total) AS DOUBLE)) AS hhi,
       100.0 * CAST(sum(CASE WHEN rank <= 3 THEN volume_l END) AS DOUBLE) / CAST(max(total) AS DOUBLE) AS top3_share,
       max(CASE WHEN rank = 1 THEN company END) AS leader_company,
       100.0 * CAST(max(CASE WHEN rank = 1 THEN volume_l END) AS DOUBLE) / CAST(max(total) AS DOUBLE) AS leader_share,
       CASE WHEN sum(volume_l * volume_l) * 10000 < max(total) * max(total) * 1500 THEN 'BAIXA_CONCENTRACAO'
            WHEN sum(volume_l * volume_l) * 10000 < max(total) * max(total) * 2500 THEN 'CONCENTRACAO_MODERADA'
            ELSE 'ALTA_CONCENTRACAO' END AS band
FROM pos GROUP BY month, state, product
