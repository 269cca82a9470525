SELECT row_index, row_index - (SELECT (min(row_index) + max(row_index)) // 2 FROM train_inputs) AS local_index,
       cell_id, indices, "values"
FROM well_formed
WHERE dataset = 'train_inputs' AND row_index >= (SELECT (min(row_index) + max(row_index)) // 2 FROM train_inputs)
