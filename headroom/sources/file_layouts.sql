-- Each delivered file with its column names. A name already taken gets the first free suffix.
WITH RECURSIVE kinds(statement_kind, required) AS (
    VALUES
        ('limit', ['LIMIT_ID', 'LIABILITY_NUMBER', 'TXN_DATE', 'EXPIRY_DATE', 'DATE_TIME', 'REDUCING_LIMIT',
            'INTERNAL_AMOUNT', 'AVAIL_AMT']),
        ('loan', ['txn_date', 'customer', 'co_code', 'limit_refference', 'ld_id', 'amount_lcy']),
        ('overdraft', ['mov_date', 'customer', 'co_code', 'so_taikhoan', 'working_balance']),
        ('overdue', ['txn_date', 'customer', 'co_code', 'limit_refference', 'ld_id', 'amount_lcy']),
        ('card', ['txn_date', 'cif', 'branch_code_t24', 'visa_contract', 'current_bal']),
        ('guarantee', ['txn_date', 'customer', 'giatri_con_lai_quydoi', 'currency', 'limit_reference']),
        ('lc', ['cif_id', 'os_lc_amount', 'contract_ccy', 'credit_line'])
),
files AS (
    SELECT *,
        '("(?:[^"]|"")*"|[^"' || regexp_escape(field_sep) || ']*)' || regexp_escape(field_sep) AS field_pattern,
        nullif(regexp_replace(header_line, '^\x{FEFF}', ''), '') || field_sep AS header
    FROM feed_files LEFT JOIN kinds USING (statement_kind)
),
headers AS (
    SELECT *,
        list_transform(
            if(regexp_full_match(header, '(?:' || field_pattern || ')+'),
                regexp_extract_all(header, field_pattern, 1), []),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
        ) AS written
    FROM files
),
snake AS (
    SELECT file_id, written
        .list_transform(lambda x: translate(strip_accents(x), 'đĐ', 'dD'))
        .list_transform(lambda x: lower(regexp_replace(x, '([a-z])([A-Z])', '\1_\2', 'g')))
        .list_transform(lambda x: trim(regexp_replace(x, '[^a-z0-9]+', '_', 'g'), '_'))
        .list_transform(lambda x: if(regexp_matches(x, '^[a-z]'), x, 'x' || x)) AS wanted
    FROM headers
),
named(file_id, wanted, taken) AS (
    SELECT file_id, wanted, []::VARCHAR[] FROM snake
    UNION ALL
    SELECT file_id, wanted[2:], list_append(taken, list_filter(
        list_transform(range(1, len(taken) + 2), lambda n: if(n = 1, wanted[1], wanted[1] || '_' || n)),
        lambda choice: NOT list_contains(taken, choice)
    )[1])
    FROM named WHERE len(wanted) > 0
),
layouts AS (
    SELECT *, if(statement_kind = 'limit', written, taken) AS column_names
    FROM headers JOIN named USING (file_id) WHERE len(wanted) = 0
)
SELECT file_id, statement_kind, extract_date, field_sep, field_pattern, required, column_names,
    coalesce(list_filter(required, lambda x: NOT list_contains(column_names, x)), []) AS missing_columns,
    coalesce(list_has_all(column_names, required), false) AS accepted
FROM layouts
