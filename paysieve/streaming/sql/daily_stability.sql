SELECT sent_date, feature, n_current, psi, status
FROM {{daily_drift}}
