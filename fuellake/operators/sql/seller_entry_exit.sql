-- Sellers whose first or last month of positive net volume falls inside the observed months of their market.
WITH p AS (SELECT * FROM seller_volume_oracle WHERE volume_l > 0),
s AS (
  SELECT state, product, seller_key, min(company) AS company, min(company_group) AS company_group,
         min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months_active,
         sum(volume_l) AS volume_l
  FROM p GROUP BY state, product, seller_key),
m AS (SELECT state, product, min(month) AS market_first_month, max(month) AS market_last_month
      FROM p GROUP BY state, product)
SELECT state, product, seller_key, company, company_group, first_month, last_month, months_active, volume_l,
       market_first_month, market_last_month,
       CASE WHEN first_month > market_first_month AND last_month < market_last_month THEN 'ENTRADA_E_SAIDA'
            WHEN first_month > market_first_month THEN 'ENTRADA'
            ELSE 'SAIDA' END AS movement
FROM s JOIN m USING (state, product)
WHERE first_month > market_first_month OR last_month < market_last_month
