-- uses: limit_totals_by_kind
SELECT * EXCLUDE (kind) FROM limit_totals_by_kind WHERE kind = 'card'
