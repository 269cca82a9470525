SELECT row_index, row_index // 10 * 10 + 1 AS subset, row_index % 10 AS dataset_row_index, width AS size, indices, "values"
FROM well_formed
WHERE dataset = 'train_inputs'
