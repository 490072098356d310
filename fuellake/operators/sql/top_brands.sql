-- Top ten brands per snapshot and state by stations.
SELECT snapshot_date, state, rank, brand, outlets, share_pct FROM (
  SELECT snapshot_date, state, CAST(row_number() OVER (PARTITION BY snapshot_date, state ORDER BY outlets DESC, brand) AS INT) AS rank,
         brand, outlets, round(100.0 * outlets / sum(outlets) OVER (PARTITION BY snapshot_date, state), 2) AS share_pct
  FROM network_o) WHERE rank <= 10
