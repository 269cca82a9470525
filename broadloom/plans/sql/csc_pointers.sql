WITH counts AS (
  SELECT col_index, count(value) AS nnz
  FROM (SELECT col_index FROM peaks UNION ALL SELECT max(col_index) + 1 FROM peaks)
  LEFT JOIN (SELECT col_index, value FROM entries WHERE dataset = 'train_inputs') USING (col_index)
  GROUP BY col_index
)
SELECT CAST(col_index AS INTEGER) AS col_index, nnz, CAST(sum(nnz) OVER (ORDER BY col_index) - nnz AS BIGINT) AS col_ptr
FROM counts
