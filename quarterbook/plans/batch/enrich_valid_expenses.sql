-- uses: parsed_stage, registry_entries
SELECT reg_id, fiscal_year, fiscal_quarter, tax_digits AS tax_id, stripped_name AS legal_name,
    money AS amount, company IS NOT NULL AS is_matched, registry_reg_id, category,
    coalesce(written_state, 'SEM_MATCH') AS state_code
FROM parsed_stage
LEFT JOIN (
    SELECT tax_id AS company, tidy[1] AS registry_reg_id, category, tidy[11] AS written_state
    FROM registry_entries
    WHERE origin = 'rows'
    QUALIFY row_number() OVER (
        PARTITION BY tax_id ORDER BY tidy[11] IS NULL, status <> 'ATIVA', tidy[1], tidy[11], category
    ) = 1
) ON company = tax_digits
WHERE outcome = 'kept'
