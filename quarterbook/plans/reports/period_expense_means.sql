SELECT fiscal_year, fiscal_quarter, count(*) AS period_rows,
    sum(amount)::DECIMAL(32, 2) AS period_amount, sum(amount)::DOUBLE / count(*) AS period_mean
FROM expenses
WHERE tax_id <> ''
GROUP BY ALL
