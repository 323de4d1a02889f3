-- uses: connected_borrowers customer_exposure
SELECT extract_date, group_id, count(*) AS member_count, sum(e.granted) AS granted, sum(e.exposure) AS exposure,
    sum(overdue) AS overdue, greatest(sum(e.exposure - e.granted), 0) AS excess,
    first(customer ORDER BY e.exposure DESC, customer) AS largest_member
FROM customer_exposure e JOIN connected_borrowers USING (customer)
GROUP BY extract_date, group_id
