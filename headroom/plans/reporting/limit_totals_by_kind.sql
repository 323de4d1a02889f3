-- uses: plain_kind_sums
SELECT extract_date, customer, kind,
    CASE WHEN kind <> 'standalone' OR all_flagged THEN granted_n END AS total_hm_quayvong,
    CASE WHEN kind <> 'standalone' OR all_flagged THEN granted_y END AS total_hm_khong_quayvong,
    CASE kind
        WHEN 'parent' THEN if(all_readable_n, greatest(remaining_n, 0), 0)
        WHEN 'card' THEN if(all_readable, remaining_n, NULL)
        ELSE remaining_n
    END AS total_hm_quayvong_conlai,
    greatest(remaining_y, 0) AS total_hm_khongquayvong_conlai
FROM plain_kind_sums
