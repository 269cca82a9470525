WITH slots AS (
  SELECT row_index, width, unnest(range((width + 3999) // 4000)) AS block_id
  FROM well_formed WHERE dataset = 'train_inputs'
),
filled AS (
  SELECT row_index, col_index // 4000 AS block_id,
         list(col_index % 4000 ORDER BY col_index) AS indices, list(value ORDER BY col_index) AS "values"
  FROM entries WHERE dataset = 'train_inputs'
  GROUP BY ALL
)
SELECT row_index, CAST(block_id AS INTEGER) AS block_id, CAST(least(4000, width - 4000 * block_id) AS INTEGER) AS size,
       coalesce(indices, []) AS indices, coalesce("values", []) AS "values"
FROM slots LEFT JOIN filled USING (row_index, block_id)
