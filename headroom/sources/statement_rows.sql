-- Every statement row with its fields read.
-- uses: statement_fields
WITH written AS (
    SELECT *,
        f[if(source = 'lc', 1, 2)] AS raw_key,
        f[CASE source WHEN 'limit' THEN 7 WHEN 'guarantee' THEN 3 WHEN 'lc' THEN 2 ELSE len(f) END] AS raw_amount,
        f[CASE source WHEN 'limit' THEN 3 WHEN 'lc' THEN NULL ELSE 1 END] AS raw_date,
        f[CASE WHEN source IN ('loan', 'overdraft', 'overdue', 'card') THEN 3 END] AS raw_branch,
        f[CASE WHEN source IN ('loan', 'overdue') THEN 5 WHEN source IN ('overdraft', 'card') THEN 4 END]
            AS raw_contract,
        f[CASE WHEN source IN ('loan', 'overdue', 'lc') THEN 4 WHEN source = 'guarantee' THEN 5 END]
            AS raw_reference,
        f[CASE source WHEN 'guarantee' THEN 4 WHEN 'lc' THEN 3 END] AS currency,
        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number_pattern
    FROM statement_fields
),
unpadded AS (
    SELECT *,
        nullif(regexp_replace(trim(raw_key, ' '), '^0+([0-9])', '\1'), '') AS customer,
        regexp_replace(trim(raw_reference, ' '), '^0+([0-9])', '\1') AS bare_reference,
        regexp_extract(raw_date, '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', ['m', 'd', 'y']) AS parts
    FROM written
)
SELECT *,
    coalesce(customer NOT IN ('0', 'null'), false) AS is_real,
    CASE WHEN regexp_full_match(raw_amount, number_pattern) THEN try_cast(trim(raw_amount) AS DECIMAL(24, 4)) END
        AS amount,
    CASE WHEN regexp_full_match(f[8], number_pattern) THEN try_cast(trim(f[8]) AS DECIMAL(24, 4)) END
        AS remaining,
    try_cast(nullif(parts.y, '0000') || '-' || parts.m || '-' || parts.d AS DATE) AS statement_date,
    nullif(nullif(raw_branch, ''), 'null') AS branch,
    nullif(nullif(raw_contract, ''), 'null') AS contract,
    nullif(regexp_replace(
        if(regexp_matches(bare_reference, '\.[0-9]+$'), rtrim(bare_reference, '0'), bare_reference), '\.$', ''
    ), '') AS reference,
    epoch_us(received_at) >= epoch_us(extract_date::TIMESTAMP + INTERVAL 3 DAY) AS is_late
FROM unpadded
