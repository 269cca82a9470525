SELECT row_index, width AS size, indices, "values"
FROM well_formed
WHERE dataset = 'train_inputs' AND is_clean
