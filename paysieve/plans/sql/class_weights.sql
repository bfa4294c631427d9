SELECT
    is_fraud,
    count(*) AS n_rows,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM {{time_split}}
WHERE split_name = 'train'
GROUP BY is_fraud
