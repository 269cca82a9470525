SELECT row_number() OVER (ORDER BY dataset = 'test_inputs', row_index) - 1 AS new_row, dataset, row_index, cell_id,
       CAST(len(indices) AS INTEGER) AS nnz
FROM well_formed
WHERE is_clean AND dataset IN ('train_inputs', 'test_inputs')
