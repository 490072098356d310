-- Typed annual locality sales of the latest batch and the years 2022-2024.
SELECT * FROM sales_o
