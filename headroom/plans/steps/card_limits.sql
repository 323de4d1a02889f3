-- uses: active_limits parent_limits
SELECT * FROM active_limits c
ANTI JOIN parent_limits p ON p.extract_date = c.extract_date AND p.customer IS NOT DISTINCT FROM c.customer
WHERE c.kind = 'card'
