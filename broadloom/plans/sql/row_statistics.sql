SELECT dataset, row_index, CAST(len(indices) AS INTEGER) AS nnz, coalesce(list_sum("values"), 0) AS total,
       sqrt(coalesce(list_sum(list_transform("values", lambda v: v * v)), 0)) AS norm,
       CASE WHEN donor_id IS NOT NULL THEN median(CAST(len(indices) AS DOUBLE)) OVER (PARTITION BY donor_id)
       END AS donor_median_nnz
FROM well_formed
WHERE is_clean AND dataset IN ('train_inputs', 'test_inputs')
