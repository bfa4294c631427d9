-- Every message once, with its inputs and the first field that breaks a rule.
WITH messages AS (
    SELECT DISTINCT
        *,
        -- DuckDB's parser would let NaN, Infinity and trailing commas pass.
        coalesce(
            json_valid(payload)
            AND regexp_matches(payload, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
            ),
            false
        ) AS is_object
    FROM request_messages
),
entries AS (
    SELECT
        message_id,
        unnest(json_keys(document)) AS json_key,
        unnest(json_extract(document, '$.*')) AS entry,
        generate_subscripts(json_keys(document), 1) AS place
    FROM (SELECT message_id, if(is_object, payload, '{}') AS document FROM messages)
),
fields AS (
    SELECT unnest(names) AS field, generate_subscripts(names, 1) AS field_no
    FROM (
        SELECT ['transaction_id', 'amount', 'time', 'timestamp']
            || ['v' || i FOR i IN range(1, 29)] AS names
    )
),
given AS (
    SELECT message_id, field, coalesce(json_type(entry), 'NULL') AS kind, entry ->> '$' AS content
    FROM entries
    JOIN fields ON json_key = field OR (field_no > 4 AND json_key = upper(field))
    QUALIFY row_number() OVER (PARTITION BY message_id, field ORDER BY json_key, place DESC) = 1
),
judged AS (
    SELECT
        message_id,
        field,
        field_no,
        content,
        CASE
            WHEN regexp_full_match(content, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(content AS DOUBLE))
            THEN try_cast(content AS DOUBLE)
        END AS number,
        CASE
            WHEN field = 'amount' THEN number > 0
            WHEN kind IS NULL THEN true
            WHEN field = 'time' THEN kind = 'NULL' OR number >= 0
            WHEN field_no <= 4 THEN kind IN ('NULL', 'VARCHAR')
            ELSE number IS NOT NULL
        END AS is_fine
    FROM (SELECT message_id, fields.* FROM messages, fields)
    LEFT JOIN given USING (message_id, field)
),
requests AS (
    SELECT
        message_id,
        arg_min(field, field_no) FILTER (is_fine IS NOT TRUE) AS broken_field,
        max(content) FILTER (field = 'transaction_id' AND content != '') AS given_id,
        coalesce(max(number) FILTER (field = 'time'), 3600) AS time_s,
        list(coalesce(number, 0) ORDER BY field_no) FILTER (field_no > 4) AS v,
        max(number) FILTER (field = 'amount') AS amount
    FROM judged
    GROUP BY message_id
)
SELECT
    *,
    coalesce(given_id, printf('tx_%012x', message_id)) AS transaction_id,
    if(is_object, broken_field, 'payload') AS failed_field
FROM messages
JOIN requests USING (message_id)
