WITH cells AS (
  SELECT dataset, row_index, unnest(range(17000, least(17500, width))) AS col_index
  FROM well_formed WHERE dataset = 'train_targets'
)
SELECT row_index, 17000 AS col_start, CAST(max(col_index) + 1 AS INTEGER) AS col_end,
       list(coalesce(value, 0) ORDER BY col_index) AS "values"
FROM cells LEFT JOIN entries USING (dataset, row_index, col_index)
GROUP BY row_index
