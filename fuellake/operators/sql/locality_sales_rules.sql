-- The four locality-sales rules over the typed sales.
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE volume IS NULL OR volume < 0) AS a1,
         count(*) FILTER (WHERE code IS NOT NULL AND NOT regexp_full_match(code, '[0-9]{7}')) AS a2,
         count(*) FILTER (WHERE product = 'UNMAPPED') AS a3,
         count(*) FILTER (WHERE is_duplicate) AS a4
  FROM sales_o),
r AS (
  SELECT 'VENDA_MUNICIPIO_001' AS rule_id, total, a1 AS affected FROM c UNION ALL
  SELECT 'VENDA_MUNICIPIO_002', total, a2 FROM c UNION ALL
  SELECT 'VENDA_MUNICIPIO_003', total, a3 FROM c UNION ALL
  SELECT 'VENDA_MUNICIPIO_004', total, a4 FROM c)
SELECT rule_id, 'silver_locality_sales' AS table_name, total, affected,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * affected / total, 4) END AS affected_pct,
       CASE WHEN affected = 0 THEN 'APROVADA' ELSE 'ATENCAO' END AS status
FROM r
