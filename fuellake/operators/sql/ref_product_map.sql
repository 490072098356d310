-- Product mapping cleaned to one row per (source, label).
SELECT * FROM ref_products
