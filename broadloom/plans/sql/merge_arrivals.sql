WITH start AS (SELECT * FROM well_formed WHERE dataset = 'test_inputs' AND is_clean),
winners AS (
  SELECT w.cell_id, arrival_id, "values"
  FROM well_formed w JOIN (SELECT DISTINCT arrival_id, measured_at FROM cell_arrivals) ON arrival_id = row_index
  WHERE dataset = 'cell_arrivals' AND is_clean AND w.cell_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY w.cell_id ORDER BY measured_at DESC NULLS LAST, arrival_id DESC) = 1
),
merged AS (
  SELECT row_index, cell_id, CASE WHEN arrival_id IS NULL THEN 'kept' ELSE 'updated' END AS origin, arrival_id,
         coalesce(winners."values", start."values") AS numbers
  FROM start LEFT JOIN winners USING (cell_id)
  UNION ALL
  SELECT (SELECT max(row_index) FROM test_inputs) + row_number() OVER (ORDER BY arrival_id), cell_id, 'inserted',
         arrival_id, "values"
  FROM winners ANTI JOIN start USING (cell_id)
)
SELECT row_index, cell_id, origin, arrival_id, CAST(len(numbers) AS INTEGER) AS nnz, coalesce(list_sum(numbers), 0) AS total
FROM merged
