-- uses: union_debt_sources
SELECT extract_date, customer, loaiduno, sum(duno) AS duno FROM union_debt_sources GROUP BY ALL
