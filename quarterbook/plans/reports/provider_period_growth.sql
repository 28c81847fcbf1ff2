-- uses: provider_totals
WITH based AS (
    SELECT now.tax_id, now.fiscal_year, now.fiscal_quarter, now.amount, ago.amount AS year_ago_amount,
        first_value(now.amount) OVER (PARTITION BY now.tax_id ORDER BY now.step) AS first_amount
    FROM provider_totals AS now
    LEFT JOIN provider_totals AS ago ON ago.tax_id = now.tax_id AND ago.step = now.step - 4
), grown AS (
    SELECT *, [
        ((((amount - base) * 100)::HUGEINT * 100000 // nullif((base * 100)::HUGEINT, 0))
            ::DECIMAL(34, 0) * 0.001)::DECIMAL(32, 2)
        FOR base IN [year_ago_amount, first_amount]
    ] AS growth
    FROM based
)
SELECT * EXCLUDE (growth), growth[1] AS year_growth_pct, growth[2] AS since_first_pct FROM grown
