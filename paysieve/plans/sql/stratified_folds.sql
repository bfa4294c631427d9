SELECT
    row_id,
    is_fraud,
    (ntile(3) OVER (PARTITION BY is_fraud ORDER BY time_s, row_id) - 1)::INT AS fold_no
FROM {{time_split}}
WHERE split_name = 'train'
