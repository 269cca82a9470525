SELECT row_index, e.col_index, cell_id, gene_id, value
FROM entries e LEFT JOIN genes g ON e.col_index = g.col_index
WHERE dataset = 'train_targets'
