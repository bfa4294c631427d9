-- The split history with its features, from the amount figures of the train split.
WITH payments AS (SELECT * FROM {{split_payments}}, {{amount_statistics}})
SELECT * FROM {{features_of_payments}}
