WITH earlier AS {{tracked_history}},
later AS (SELECT series, 'live' AS period, x FROM {{tracked_requests}})
SELECT series AS feature, * EXCLUDE (series, period)
FROM {{bins_of_samples}}
