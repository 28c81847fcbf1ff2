-- uses: parsed_lines
SELECT source_file,
    CASE
        WHEN bool_or(is_expense AND is_malformed) THEN 'bad_amount'
        WHEN max(fiscal_year) IS NULL THEN 'no_period'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS data_rows,
    count(*) FILTER (is_expense) AS expense_rows
FROM parsed_lines
GROUP BY source_file
