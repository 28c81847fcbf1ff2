-- uses: located_expenses
-- Each provider's total per period; consecutive quarters have consecutive steps.
SELECT tax_id, state_code, fiscal_year, fiscal_quarter,
    fiscal_year::INTEGER * 10 + fiscal_quarter AS period_key,
    fiscal_year::INTEGER * 4 + fiscal_quarter AS step,
    sum(amount)::DECIMAL(32, 2) AS amount
FROM located_expenses
WHERE tax_id IS NOT NULL
GROUP BY ALL
