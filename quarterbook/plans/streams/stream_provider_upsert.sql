-- uses: registry_entries
WITH steps AS (
    SELECT *, NULL::TIMESTAMP AS received_at, 0 AS step FROM providers
    UNION ALL
    SELECT tax_id, reg_id, legal_name, category, state_code, status, received_at,
        row_number() OVER (ORDER BY received_at, reg_id NULLS FIRST, legal_name,
            category NULLS FIRST, state_code NULLS FIRST, status)
    FROM registry_entries
    WHERE origin = 'rows' AND legal_name IS NOT NULL AND length(tax_id) = 14
)
SELECT tax_id,
    arg_max(reg_id, step) FILTER (reg_id IS NOT NULL) AS reg_id,
    arg_max(legal_name, step) AS legal_name,
    arg_max(category, step) FILTER (category IS NOT NULL) AS category,
    arg_max(state_code, step) FILTER (state_code IS NOT NULL) AS state_code,
    if(bool_or(status = 'ATIVA'), 'ATIVA', arg_max(status, step)) AS status,
    max(received_at) AS last_received_at
FROM steps
GROUP BY tax_id
