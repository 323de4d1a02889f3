-- uses: active_limits
SELECT * FROM active_limits WHERE kind = 'parent'
