-- Annual seller volumes against annual locality sales per (year, state, reconciliation group).
WITH s AS (
  SELECT year, state, reconciliation_group, sum(volume) AS seller_volume, count(DISTINCT month) AS months
  FROM volumes_o WHERE state_valid AND volume_present AND reconciliation_group <> 'UNMAPPED' GROUP BY ALL),
l AS (
  SELECT year, state, reconciliation_group, sum(volume) AS locality_volume
  FROM sales_o WHERE volume_valid AND reconciliation_group <> 'UNMAPPED' GROUP BY ALL)
SELECT year, state, reconciliation_group, seller_volume, locality_volume, months,
       seller_volume - locality_volume AS diff,
       CASE WHEN locality_volume <> 0 THEN 100.0 * CAST(seller_volume - locality_volume AS DOUBLE) / CAST(locality_volume AS DOUBLE) END AS diff_pct,
       CASE WHEN seller_volume IS NULL OR locality_volume IS NULL THEN 'SEM_BASE_COMPARAVEL'
            WHEN months < 12 THEN 'PERIODO_INCOMPLETO'
            WHEN locality_volume <> 0 AND abs(seller_volume - locality_volume) * 100 <= abs(locality_volume) THEN 'COMPATIVEL'
            ELSE 'DIVERGENCIA_DE_ESCOPO' END AS status
FROM s FULL OUTER JOIN l USING (year, state, reconciliation_group)
