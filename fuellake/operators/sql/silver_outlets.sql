-- Typed station registry of the latest batch.
SELECT * FROM outlets_o
