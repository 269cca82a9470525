SELECT dataset, row_index, cell_id, reason
FROM checked
WHERE dataset <> 'cell_arrivals' AND reason IS NOT NULL
