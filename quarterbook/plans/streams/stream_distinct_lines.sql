-- uses: parsed_lines
SELECT fiscal_year, fiscal_quarter, sum(copies)::BIGINT AS received_lines, count(*) AS distinct_lines,
    coalesce(sum(closing) FILTER (is_expense), 0)::DECIMAL(32, 2) AS expense_amount
FROM (SELECT * EXCLUDE (source_file, received_at), count(*) AS copies FROM parsed_lines GROUP BY ALL)
WHERE fiscal_year IS NOT NULL
GROUP BY 1, 2
