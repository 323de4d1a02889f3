-- uses: classify_product
SELECT * EXCLUDE (loaiduno) FROM classify_product
