-- Net volume per market and seller of valid, mapped main-product rows.
SELECT month, state, product, seller_key, volume_l, CAST(volume_l / 1000 AS DOUBLE) AS volume_m3, rows,
       negative_rows, duplicate_rows, company, company_group
FROM seller_volume_oracle
