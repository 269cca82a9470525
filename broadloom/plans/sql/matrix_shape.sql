SELECT dataset, max(row_index) + 1 AS num_rows, count(*) AS stored_rows, CAST(max(d.width) AS BIGINT) AS num_cols,
       count(w.indices) AS well_formed_rows, CAST(coalesce(sum(len(w.indices)), 0) AS BIGINT) AS nnz,
       count(*) FILTER (len(w.indices) = 0) AS empty_rows, nnz / nullif(well_formed_rows * num_cols, 0) AS density
FROM delivered d LEFT JOIN well_formed w USING (dataset, row_index)
WHERE dataset <> 'cell_arrivals'
GROUP BY dataset
