-- uses: exposure_positions limit_summary
WITH loans AS (
    SELECT extract_date, customer, loaiduno, contract, sum(amount) AS amount
    FROM exposure_positions
    WHERE source = 'loan' AND customer NOT IN ('0', 'null') AND contract IS NOT NULL AND amount > 0
        AND loaiduno <> 'khac'
    GROUP BY ALL
),
queued AS (
    SELECT l.*, coalesce(if(loaiduno = 'quayvong', total_hm_quayvong, total_hm_khong_quayvong), 0) + amount
        - sum(amount) OVER (PARTITION BY l.extract_date, customer, loaiduno ORDER BY contract) AS room
    FROM loans l
    LEFT JOIN limit_summary s ON s.extract_date = l.extract_date AND liability_number = customer
)
SELECT * EXCLUDE (room), least(greatest(room, 0), amount) AS covered, amount - covered AS uncovered FROM queued
