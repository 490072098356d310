-- Typed monthly seller volumes of the latest batch and the years 2022-2024.
SELECT * FROM volumes_o
