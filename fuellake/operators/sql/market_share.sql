-- Share and rank of every positive seller in its market.
SELECT month, state, product, seller_key, company, company_group, volume_l,
       100.0 * CAST(volume_l AS DOUBLE) / CAST(sum(volume_l) OVER (PARTITION BY month, state, product) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY month, state, product ORDER BY volume_l DESC, seller_key) AS INT) AS rank
FROM seller_volume_oracle WHERE volume_l > 0
