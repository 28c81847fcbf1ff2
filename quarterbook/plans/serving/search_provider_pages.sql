-- uses: search_matches
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY legal_name, tax_id) AS match_no,
    tax_id, reg_id, legal_name, category, state_code, status,
    count(*) OVER (PARTITION BY request_id) AS total_matches
FROM search_matches
QUALIFY (match_no - 1) // size = page - 1
