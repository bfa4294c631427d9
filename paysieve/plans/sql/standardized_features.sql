WITH cells AS (
    SELECT row_id, split_name, unnest(range(46)) AS feature_no, unnest(features) AS x
    FROM {{history_features}}
),
scaling AS (
    SELECT feature_no, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM cells
    WHERE split_name = 'train'
    GROUP BY feature_no
)
SELECT row_id, split_name, list((x - center) / spread ORDER BY feature_no) AS scaled
FROM cells
JOIN scaling USING (feature_no)
GROUP BY row_id, split_name
