-- uses: located_expenses
SELECT state_code, fiscal_year,
    (sum(amount) FILTER (fiscal_quarter = 1))::DECIMAL(32, 2) AS q1_amount,
    (sum(amount) FILTER (fiscal_quarter = 2))::DECIMAL(32, 2) AS q2_amount,
    (sum(amount) FILTER (fiscal_quarter = 3))::DECIMAL(32, 2) AS q3_amount,
    (sum(amount) FILTER (fiscal_quarter = 4))::DECIMAL(32, 2) AS q4_amount,
    (sum(sum(amount)) OVER (PARTITION BY state_code))::DECIMAL(32, 2) AS state_total
FROM located_expenses
GROUP BY state_code, fiscal_year
