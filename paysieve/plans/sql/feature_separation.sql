WITH measured AS (
    SELECT * FROM (
        SELECT generate_subscripts(features, 1) - 1 AS feature_no, unnest(features) AS x, is_fraud
        FROM {{history_features}}
        WHERE split_name = 'train'
    )
    WHERE isfinite(x)
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM measured
    WINDOW rising AS (PARTITION BY feature_no ORDER BY round(x, 9))
),
figures AS (
    SELECT
        feature_no,
        feature,
        count(x) AS n_rows,
        count(x) FILTER (is_fraud = 1) AS n_frauds,
        avg(x) FILTER (is_fraud = 1) AS mean_fraud,
        avg(x) FILTER (is_fraud = 0) AS mean_legitimate,
        if(min(x) < max(x) AND min(is_fraud) < max(is_fraud), corr(x, is_fraud), NULL) AS correlation,
        (avg(middle_rank) FILTER (is_fraud = 1) - (n_frauds + 1) / 2) / nullif(n_rows - n_frauds, 0) AS roc_auc
    FROM feature_catalog
    LEFT JOIN ranked USING (feature_no)
    GROUP BY feature_no, feature
)
SELECT
    * EXCLUDE (feature_no),
    row_number() OVER (ORDER BY round(abs(roc_auc - 0.5), 9) DESC NULLS LAST, feature_no)::INT AS separation_rank
FROM figures
