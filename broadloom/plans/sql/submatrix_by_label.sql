WITH cells AS (SELECT row_index, cell_id, donor_id FROM well_formed WHERE dataset = 'train_inputs'),
chosen AS (
  SELECT col_index, CAST(row_number() OVER (ORDER BY col_index) - 1 AS INTEGER) AS new_col
  FROM peaks WHERE starts_with(coordinate, 'chr1:')
),
filled AS (
  SELECT row_index, list(new_col ORDER BY new_col) AS indices, list(value ORDER BY new_col) AS "values"
  FROM entries JOIN chosen USING (col_index) WHERE dataset = 'train_inputs'
  GROUP BY row_index
)
SELECT row_number() OVER (ORDER BY row_index) - 1 AS new_row, row_index, cell_id,
       CAST((SELECT count(*) FROM chosen) AS INTEGER) AS size,
       coalesce(indices, []) AS indices, coalesce("values", []) AS "values"
FROM cells LEFT JOIN filled USING (row_index)
WHERE donor_id = (SELECT donor_id FROM cells WHERE donor_id IS NOT NULL
                  GROUP BY donor_id ORDER BY count(*) DESC, donor_id LIMIT 1)
