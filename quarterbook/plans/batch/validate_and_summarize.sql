-- uses: enrich_valid_expenses
SELECT legal_name, state_code, sum(amount)::DECIMAL(32, 2) AS total_amount,
    avg(amount::DOUBLE) AS mean_amount, stddev_samp(amount::DOUBLE) AS stddev_amount
FROM enrich_valid_expenses
GROUP BY ALL
