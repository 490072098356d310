-- One row per valid station tax id.
SELECT tax_id, min(razaosocial) AS razaosocial, min(state) AS state, min(municipio) AS municipio, min(brand) AS brand,
       max(snapshot_date) AS snapshot_date
FROM outlets_o WHERE tax_id_valid GROUP BY tax_id
