-- One row per valid (code, state) with least name and region.
SELECT * FROM localities_o
