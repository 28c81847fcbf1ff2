-- uses: registry_entries
WITH placed AS (
    SELECT tax_id, reg_id, state_code,
        row_number() OVER (PARTITION BY tax_id ORDER BY status <> 'ATIVA', reg_id, state_code) AS place
    FROM registry_entries
    WHERE origin = 'rows' AND length(tax_id) = 14
)
SELECT tax_id, count(*) AS entries, count(DISTINCT reg_id) AS registrations,
    first(reg_id ORDER BY place) AS active_reg_id,
    first(state_code ORDER BY place) AS active_state,
    first(reg_id ORDER BY state_code IS NULL, place) AS complete_reg_id,
    first(state_code ORDER BY state_code IS NULL, place) AS complete_state,
    (active_reg_id IS DISTINCT FROM complete_reg_id) OR (active_state IS DISTINCT FROM complete_state)
        AS rules_differ
FROM placed
GROUP BY tax_id
HAVING count(*) > 1
