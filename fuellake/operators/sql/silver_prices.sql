-- Typed, mapped and flagged price observations of the latest batch and the years 2022-2024.
SELECT * FROM prices_o
