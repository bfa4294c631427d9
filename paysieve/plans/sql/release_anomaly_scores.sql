SELECT message_id, model_version, raw_score, anomaly_score
FROM {{scored_requests}}
