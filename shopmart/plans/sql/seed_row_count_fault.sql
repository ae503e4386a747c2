-- One row with the count when the seed does not hold exactly two rows.
SELECT count(*) AS n FROM new_centers HAVING count(*) <> 2
