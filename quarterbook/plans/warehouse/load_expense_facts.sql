-- uses: parsed_stage
SELECT filer AS reg_id, tax_digits AS tax_id, trimmed_name AS legal_name,
    year_no AS fiscal_year, quarter_no AS fiscal_quarter, money AS amount
FROM parsed_stage
WHERE is_fact
