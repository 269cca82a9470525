SELECT *, (SELECT min(row_index) FROM train_targets WHERE cell_id = input_cell_id) AS found_at
FROM (SELECT row_index,
             CASE WHEN i.row_index IS NULL THEN 'missing_input'
                  WHEN t.row_index IS NULL THEN 'missing_target'
                  WHEN i.cell_id IS NULL OR t.cell_id IS NULL THEN 'null_label'
                  WHEN i.cell_id <> t.cell_id THEN 'label_mismatch'
             END AS problem,
             i.cell_id AS input_cell_id, t.cell_id AS target_cell_id
      FROM train_inputs i FULL JOIN train_targets t USING (row_index))
WHERE problem IS NOT NULL
