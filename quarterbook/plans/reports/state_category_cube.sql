-- uses: located_expenses
WITH grains AS (
    SELECT 'state_category' AS grain, * FROM located_expenses
    UNION ALL
    SELECT 'state', * REPLACE ('*' AS category) FROM located_expenses
    UNION ALL
    SELECT 'category', * REPLACE ('*' AS state_code) FROM located_expenses
    UNION ALL
    SELECT 'overall', * REPLACE ('*' AS state_code, '*' AS category) FROM located_expenses
)
SELECT fiscal_year, fiscal_quarter, grain, state_code, category,
    sum(amount)::DECIMAL(32, 2) AS total_amount, count(*) AS fact_rows,
    count(DISTINCT tax_id) AS provider_count,
    (((total_amount * 1000)::HUGEINT // nullif(provider_count, 0))::DECIMAL(34, 0) * 0.001)
        ::DECIMAL(32, 2) AS mean_per_provider
FROM grains
GROUP BY 1, 2, 3, 4, 5
