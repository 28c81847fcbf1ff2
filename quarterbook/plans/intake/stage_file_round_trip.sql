SELECT unnest(['plain', 'compressed']) AS copy_kind,
    nullif(reg_id, '') AS reg_id,
    nullif(amount, '') AS amount,
    nullif(fiscal_year, '') AS fiscal_year,
    nullif(fiscal_quarter, '') AS fiscal_quarter,
    nullif(tax_id, '') AS tax_id,
    nullif(legal_name, '') AS legal_name
FROM staged_expenses
