-- uses: located_expenses
SELECT (row_number() OVER (ORDER BY total_amount DESC, state_code))::INTEGER AS rank_no, *,
    (((total_amount * 1000)::HUGEINT // provider_count)::DECIMAL(34, 0) * 0.001)::DECIMAL(32, 2)
        AS mean_per_provider
FROM (
    SELECT state_code, sum(amount)::DECIMAL(32, 2) AS total_amount,
        count(DISTINCT tax_id) AS provider_count
    FROM located_expenses
    WHERE tax_id <> ''
    GROUP BY state_code
)
QUALIFY rank_no <= 5
