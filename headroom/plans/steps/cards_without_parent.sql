-- uses: counted_limits
SELECT * FROM counted_limits WHERE kind = 'card'
