-- Distinct stations per snapshot, state and brand, and their share of the state.
SELECT * FROM network_o
