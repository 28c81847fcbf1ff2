-- uses: parsed_stage
SELECT coalesce(state_code, 'NI') AS state_code, outcome, count(*) AS row_count,
    (sum(money) FILTER (outcome = 'kept'))::DECIMAL(32, 2) AS amount
FROM parsed_stage
LEFT JOIN providers ON providers.tax_id = tax_digits AND parsed_stage.tax_id IS NOT NULL
GROUP BY 1, 2
