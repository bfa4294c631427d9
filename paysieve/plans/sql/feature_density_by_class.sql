WITH signals AS (
    SELECT
        unnest(['v_vector_norm', 'v4_v14_diff']) AS feature,
        is_fraud,
        unnest([v_vector_norm, v4_v14_diff]) AS signal
    FROM {{history_features}}
    WHERE split_name = 'train'
),
curves AS (
    SELECT
        feature,
        is_fraud,
        pow(count(*), -0.2) * stddev_samp(signal) AS b,
        min(signal) - 3 * b AS first_x,
        max(signal) + 3 * b AS last_x
    FROM signals
    GROUP BY feature, is_fraud
    HAVING count(DISTINCT signal) > 1
),
points AS (
    SELECT *, first_x + point_no * (last_x - first_x) / 199 AS x
    FROM curves, range(200) AS steps (point_no)
)
SELECT
    feature,
    is_fraud,
    point_no::INT AS point_no,
    x,
    avg(exp(-pow((x - signal) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS density
FROM points
JOIN signals USING (feature, is_fraud)
GROUP BY ALL
