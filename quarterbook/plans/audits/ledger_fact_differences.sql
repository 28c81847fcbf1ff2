-- uses: quarterly_expense_totals
WITH live AS (
    SELECT reg_id, fiscal_year, fiscal_quarter, sum(amount)::DECIMAL(32, 2) AS fact_amount
    FROM expenses SEMI JOIN parsed_lines USING (fiscal_year, fiscal_quarter)
    GROUP BY ALL
)
SELECT reg_id, fiscal_year, fiscal_quarter, amount AS ledger_amount, fact_amount,
    CASE
        WHEN fact_amount IS NULL THEN 'ledger_only'
        WHEN amount IS NULL THEN 'facts_only'
        ELSE 'differs'
    END AS finding
FROM quarterly_expense_totals FULL JOIN live USING (reg_id, fiscal_year, fiscal_quarter)
WHERE amount IS DISTINCT FROM fact_amount
