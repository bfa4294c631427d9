-- Every valid request with its features under every release.
WITH payments AS (SELECT * FROM {{valid_requests}}, model_releases)
SELECT * FROM {{features_of_payments}}
