-- Every delivered matrix row with its fault, if any; the usable rows in sparse form; and their entries.
-- An arrival's id stands in row_index.
WITH delivered AS NOT MATERIALIZED (
  SELECT *, CAST(CASE WHEN dataset = 'train_targets' THEN (SELECT max(col_index) FROM genes)
                      ELSE (SELECT max(col_index) FROM peaks) END + 1 AS INTEGER) AS width
  FROM (SELECT 'train_inputs' AS dataset, row_index, cell_id, donor_id, indices, vals FROM train_inputs
        UNION ALL SELECT 'train_targets', row_index, cell_id, NULL, indices, vals FROM train_targets
        UNION ALL SELECT 'test_inputs', row_index, cell_id, donor_id, indices, vals FROM test_inputs
        UNION ALL SELECT 'cell_arrivals', arrival_id, cell_id, donor_id, indices, vals
                  FROM (SELECT DISTINCT ON (arrival_id) * FROM cell_arrivals))
),
checked AS NOT MATERIALIZED (
  SELECT *, CASE WHEN vals IS NULL OR list_count(vals) < len(vals) OR list_count(indices) < len(indices) THEN 'null'
                 WHEN len(vals) <> coalesce(len(indices), width) THEN 'length'
                 WHEN list_min(indices) < 0 OR list_max(indices) >= width THEN 'range'
                 WHEN indices <> list_sort(list_distinct(indices)) THEN 'order'
                 WHEN len(list_filter(vals, lambda v: NOT isfinite(v))) > 0 THEN 'non_finite'
            END AS reason
  FROM delivered
),
well_formed AS NOT MATERIALIZED (
  SELECT dataset, row_index, cell_id, donor_id, width, reason IS NULL AS is_clean,
         list_transform(kept, lambda e: CAST(e[1] AS INTEGER)) AS indices,
         list_transform(kept, lambda e: CAST(e[2] AS DOUBLE)) AS "values"
  FROM (SELECT *, list_filter(list_zip(coalesce(indices, range(len(vals))), vals), lambda e: e[2] <> 0) AS kept
        FROM checked
        WHERE reason IS NULL OR reason = 'non_finite')
),
entries AS NOT MATERIALIZED (
  SELECT dataset, row_index, cell_id, is_clean, unnest(indices) AS col_index, unnest("values") AS value
  FROM well_formed
)
