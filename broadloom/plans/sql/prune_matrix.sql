WITH listed AS (SELECT * FROM entries WHERE dataset = 'train_inputs' AND is_clean),
kept AS (
  SELECT col_index, CAST(row_number() OVER (ORDER BY col_index) - 1 AS INTEGER) AS new_col
  FROM listed GROUP BY col_index HAVING count(*) >= 3
)
SELECT row_number() OVER (ORDER BY row_index) - 1 AS new_row, row_index,
       CAST((SELECT count(*) FROM kept) AS INTEGER) AS size,
       list(new_col ORDER BY new_col) AS indices, list(value ORDER BY new_col) AS "values"
FROM listed JOIN kept USING (col_index)
GROUP BY row_index
