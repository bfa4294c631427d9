-- The usable payments with their place in the 70/15/15 split by time.
SELECT
    *,
    CASE
        WHEN row_number() OVER by_time <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'train'
        WHEN row_number() OVER by_time <= floor(count(*) OVER () * 0.85::DOUBLE) THEN 'validation'
        ELSE 'test'
    END AS split_name
FROM {{usable_payments}}
WINDOW by_time AS (ORDER BY time_s, row_id)
