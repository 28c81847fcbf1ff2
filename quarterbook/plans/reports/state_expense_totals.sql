-- uses: located_expenses
SELECT state_code, sum(amount)::DECIMAL(32, 2) AS total_amount,
    count(DISTINCT tax_id) AS provider_count,
    (((total_amount * 1000)::HUGEINT // nullif(provider_count, 0))::DECIMAL(34, 0) * 0.001)
        ::DECIMAL(32, 2) AS mean_per_provider
FROM located_expenses
GROUP BY state_code
