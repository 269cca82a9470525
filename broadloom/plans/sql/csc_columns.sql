WITH placed AS (
  SELECT *, (row_number() OVER (PARTITION BY col_index ORDER BY row_index) - 1) // 1000 AS segment
  FROM entries WHERE dataset = 'train_targets'
),
filled AS (
  SELECT col_index, segment, count(*) AS nnz,
         list(row_index ORDER BY row_index) AS row_indices, list(value ORDER BY row_index) AS "values"
  FROM placed GROUP BY col_index, segment
)
SELECT CAST(col_index AS INTEGER) AS col_index, CAST(coalesce(segment, 0) AS INTEGER) AS segment,
       coalesce(nnz, 0) AS nnz, coalesce(row_indices, []) AS row_indices, coalesce("values", []) AS "values"
FROM genes LEFT JOIN filled USING (col_index)
