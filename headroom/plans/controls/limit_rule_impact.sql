-- uses: limit_summary plain_kind_sums
SELECT s.extract_date, customer,
    total_hm AS reported_granted, sum(granted_n + granted_y) AS corrected_granted,
    total_hm_conlai AS reported_remaining,
    sum(if(kind = 'parent', greatest(remaining_n, 0), remaining_n) + greatest(remaining_y, 0)) AS corrected_remaining
FROM limit_summary s
JOIN plain_kind_sums k ON k.extract_date = s.extract_date AND customer IS NOT DISTINCT FROM liability_number
GROUP BY ALL
HAVING reported_granted <> corrected_granted OR reported_remaining <> corrected_remaining
