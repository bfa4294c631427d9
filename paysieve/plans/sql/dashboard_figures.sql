SELECT 'kpi' AS panel, item, figure
FROM (SELECT COLUMNS(* EXCLUDE (latest_ids))::DOUBLE FROM {{operations_summary}})
UNPIVOT (figure FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'decision', decision, n_transactions FROM {{decision_breakdown}}
UNION ALL
SELECT 'histogram', bin_no::VARCHAR, n_transactions FROM {{risk_histogram}}
UNION ALL
SELECT 'recent', transaction_id, risk_score FROM {{recent_transactions}}
UNION ALL
SELECT 'drift', unnest(['psi', 'ks_statistic']), unnest([psi, ks_statistic])
FROM {{audit_amount_drift}}
