SELECT
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS n_messages,
    count(*) FILTER (decision IS NULL) AS n_rejected,
    count(*) FILTER (decision = 'APPROVE') AS n_approve,
    count(*) FILTER (decision = 'REVIEW') AS n_review,
    count(*) FILTER (decision = 'DECLINE') AS n_decline,
    avg(risk) AS average_risk
FROM (SELECT DISTINCT message_id, sent_at FROM request_messages)
LEFT JOIN (FROM {{scored_requests}} WHERE model_version = 'linear_r3') USING (message_id)
GROUP BY hour_start
