WITH scores AS (
    SELECT
        known_version AS series,
        date_trunc('week', logged_at)::DATE AS period,
        risk_score AS x,
        period = min(period) OVER (PARTITION BY series) AS is_first
    FROM {{current_writes}}
    WHERE isfinite(risk_score)
),
earlier AS (SELECT series, x FROM scores WHERE is_first),
later AS (SELECT series, period, x FROM scores WHERE NOT is_first),
compared AS (SELECT DISTINCT series, period FROM later)
SELECT series AS model_version, period AS week_start, * EXCLUDE (series, period)
FROM {{drift_of_samples}}
