-- One row per seller match key with months active and classification.
WITH s AS (SELECT seller_key, min(vendedor) AS seller_name, min(month) AS first_month, max(month) AS last_month
           FROM volumes_o GROUP BY seller_key),
c AS (SELECT mkey(vendedor_chave) AS seller_key, *,
             row_number() OVER (PARTITION BY mkey(vendedor_chave) ORDER BY empresa_canonica NULLS LAST, grupo_economico NULLS LAST,
               fonte_classificacao NULLS LAST, vigencia_inicio NULLS LAST, vigencia_fim NULLS LAST, observacao NULLS LAST) AS r
      FROM company_groups)
SELECT s.seller_key, s.seller_name, s.first_month, s.last_month, coalesce(c.empresa_canonica, s.seller_name) AS company,
       coalesce(c.grupo_economico, 'NAO CLASSIFICADO') AS company_group, c.fonte_classificacao AS classification_source,
       pdate(c.vigencia_inicio) AS valid_from, pdate(c.vigencia_fim) AS valid_to, c.fonte_classificacao IS NOT NULL AS mapped
FROM s LEFT JOIN c ON c.seller_key = s.seller_key AND c.r = 1 AND c.seller_key <> ''
