-- uses: parsed_stage
SELECT outcome, step_no, (sum(count(verdict)) OVER (ORDER BY step_no DESC))::BIGINT AS rows_in,
    count(verdict) AS row_count
FROM (VALUES ('blank_name', 1), ('bad_amount', 2), ('bad_tax_id', 3), ('kept', 4))
    AS steps (outcome, step_no)
LEFT JOIN parsed_stage USING (outcome)
GROUP BY outcome, step_no
