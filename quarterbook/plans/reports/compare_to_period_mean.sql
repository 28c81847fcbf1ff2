-- uses: period_expense_means
SELECT expense_id, tax_id, fiscal_year, fiscal_quarter, amount, period_rows, period_mean,
    (amount * 100)::HUGEINT * period_rows > (period_amount * 100)::HUGEINT AS is_above
FROM expenses JOIN period_expense_means USING (fiscal_year, fiscal_quarter)
WHERE tax_id <> ''
