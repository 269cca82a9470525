SELECT row_index, CAST(col_index AS INTEGER) AS target_index, gene_id,
       coalesce("values"[list_position(indices, col_index)], 0) AS target
FROM (SELECT *, unnest(range(17302, 17307)) AS col_index FROM well_formed WHERE dataset = 'train_targets')
LEFT JOIN genes USING (col_index)
