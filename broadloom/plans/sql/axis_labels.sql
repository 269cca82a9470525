SELECT *, CASE WHEN label IS NOT NULL THEN count(*) OVER same END AS copies,
       CASE WHEN label IS NOT NULL THEN min(position) OVER same END AS first_position
FROM (SELECT 'train_inputs' AS axis, row_index AS position, cell_id AS label FROM train_inputs
      UNION ALL SELECT 'train_targets', row_index, cell_id FROM train_targets
      UNION ALL SELECT 'test_inputs', row_index, cell_id FROM test_inputs
      UNION ALL SELECT 'peaks', col_index, coordinate FROM peaks
      UNION ALL SELECT 'genes', col_index, gene_id FROM genes)
WINDOW same AS (PARTITION BY axis, label)
