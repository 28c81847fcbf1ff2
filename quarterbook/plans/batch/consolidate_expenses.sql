-- uses: quarterly_expense_totals, registry_entries
SELECT reg_id, fiscal_year, fiscal_quarter, amount, tax_id, legal_name
FROM quarterly_expense_totals
LEFT JOIN (
    SELECT reg_id, tax_id, legal_name FROM registry_entries WHERE origin = 'rows'
    QUALIFY row_number() OVER (PARTITION BY reg_id ORDER BY status <> 'ATIVA', tax_id, legal_name) = 1
) USING (reg_id)
