WITH earlier AS {{tracked_history}},
later AS {{tracked_requests}},
compared AS (SELECT DISTINCT series, period FROM later)
SELECT
    period AS sent_date,
    series AS feature,
    * EXCLUDE (series, period),
    ks_p_value < 0.01 AS significant
FROM {{drift_of_samples}}
