WITH sizes AS (SELECT dataset, count(*) AS n FROM well_formed WHERE is_clean GROUP BY dataset),
axes AS (
  SELECT 'train_inputs' AS dataset, col_index, coordinate AS label FROM peaks
  UNION ALL SELECT 'train_targets', col_index, gene_id FROM genes
),
sums AS (
  SELECT dataset, col_index, label, count(value) AS nnz, coalesce(fsum(value), 0) AS total,
         coalesce(fsum(value * value), 0) AS squares, min(value) AS low, max(value) AS high
  FROM axes LEFT JOIN (SELECT * FROM entries WHERE is_clean) USING (dataset, col_index)
  GROUP BY dataset, col_index, label
)
SELECT dataset, CAST(col_index AS INTEGER) AS col_index, label, nnz, total / n AS mean,
       (squares - total * total / n) / nullif(n - 1, 0) AS variance,
       CASE WHEN nnz < n THEN least(low, 0) ELSE low END AS min_value,
       CASE WHEN nnz < n THEN greatest(high, 0) ELSE high END AS max_value
FROM sums LEFT JOIN sizes USING (dataset)
