SELECT message_id, model_version, first_margin, probability
FROM {{scored_requests}}
