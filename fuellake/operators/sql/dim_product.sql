-- Conformed products with family, group, uses and main flag.
SELECT product, min(family) AS family, min(reconciliation_group) AS reconciliation_group,
       coalesce(array_to_string(list_sort(list(DISTINCT compatibility) FILTER (WHERE compatibility IS NOT NULL)), ' | '), '') AS compatibilities,
       bool_or(is_main) AS is_main
FROM ref_products GROUP BY product
