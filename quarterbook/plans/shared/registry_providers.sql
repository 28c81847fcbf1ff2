-- uses: registry_entries
-- One named provider per 14-digit tax id, for the landed rows and for the raw files.
SELECT origin, tax_id, reg_id, legal_name, category, state_code, status
FROM registry_entries
WHERE legal_name IS NOT NULL AND length(tax_id) = 14
QUALIFY row_number() OVER (
    PARTITION BY origin, tax_id
    ORDER BY status <> 'ATIVA', reg_id, legal_name, category, state_code, status
) = 1
