-- uses: provider_totals
WITH flows AS (
    SELECT now.*, if(now.fiscal_quarter = 1, now.amount, now.amount - ago.amount) AS flow
    FROM provider_totals AS now
    LEFT JOIN provider_totals AS ago ON ago.tax_id = now.tax_id AND ago.step = now.step - 1
)
SELECT now.tax_id, now.fiscal_year, now.fiscal_quarter, now.amount AS balance,
    now.flow::DECIMAL(32, 2) AS quarter_amount,
    if(count(part.flow) = 4, sum(part.flow), NULL)::DECIMAL(32, 2) AS trailing_year_amount
FROM flows AS now
JOIN flows AS part ON part.tax_id = now.tax_id AND now.step - part.step BETWEEN 0 AND 3
GROUP BY 1, 2, 3, 4, 5
