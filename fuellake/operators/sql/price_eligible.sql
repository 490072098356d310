-- Observations fit for price statistics.
SELECT * FROM eligible_o
