-- Each customer's sums per kind, before any rule voids or floors them.
-- uses: counted_limits
SELECT extract_date, customer, kind,
    coalesce(sum(granted) FILTER (flag = 'N' OR kind = 'card'), 0) AS granted_n,
    coalesce(sum(granted) FILTER (flag = 'Y' AND kind <> 'card'), 0) AS granted_y,
    coalesce(sum(remaining) FILTER (flag = 'N' OR kind = 'card'), 0) AS remaining_n,
    coalesce(sum(remaining) FILTER (flag = 'Y' AND kind <> 'card'), 0) AS remaining_y,
    count(flag) = count(*) AS all_flagged,
    count(remaining) = count(*) AS all_readable,
    count(remaining) FILTER (flag = 'N') = count(*) AS all_readable_n
FROM counted_limits
GROUP BY ALL
