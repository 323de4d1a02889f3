-- uses: customer_links
WITH RECURSIVE reach(customer, origin) AS (
    SELECT one, one FROM customer_links
    UNION
    SELECT other, origin FROM reach JOIN customer_links ON one = customer WHERE origin < other
)
SELECT customer, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY customer
