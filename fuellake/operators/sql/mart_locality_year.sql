-- Main-product sales beside annual prices per locality, product and year.
SELECT * FROM locality_mart_o
