-- Annual price per locality and product from weekly medians, with sufficiency and relative index.
SELECT * FROM locality_year_o
