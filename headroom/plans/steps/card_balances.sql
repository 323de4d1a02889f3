-- uses: union_debt_sources
SELECT * FROM union_debt_sources WHERE source = 'card'
