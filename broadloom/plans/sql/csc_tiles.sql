WITH numbered AS (
  SELECT row_index, width, row_number() OVER (ORDER BY row_index) - 1 AS new_row
  FROM well_formed WHERE dataset = 'train_inputs'
),
band_columns AS (
  SELECT new_row // 1000 AS band, count(*) AS num_rows, min(row_index) AS first_row, max(row_index) AS last_row,
         unnest(range(max(width))) AS col_index
  FROM numbered GROUP BY band
),
filled AS (
  SELECT new_row // 1000 AS band, col_index,
         list(new_row % 1000 ORDER BY new_row) AS places, list(value ORDER BY new_row) AS numbers
  FROM entries JOIN numbered USING (row_index) WHERE dataset = 'train_inputs'
  GROUP BY ALL
),
ended AS (
  SELECT *, CAST(col_index // 4000 AS INTEGER) AS block_id,
         CAST(sum(coalesce(len(places), 0)) OVER (PARTITION BY band, col_index // 4000 ORDER BY col_index) AS BIGINT) AS col_end
  FROM band_columns LEFT JOIN filled USING (band, col_index)
)
SELECT band, block_id, num_rows, count(*) AS num_cols, first_row, last_row,
       list_prepend(0, list(col_end ORDER BY col_index)) AS col_ptrs,
       flatten(list(coalesce(places, []) ORDER BY col_index)) AS row_indices,
       flatten(list(coalesce(numbers, []) ORDER BY col_index)) AS "values"
FROM ended
GROUP BY band, block_id, num_rows, first_row, last_row
