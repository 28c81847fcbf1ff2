-- uses: parsed_lines
-- The expense lines of files that have a period and no malformed expense amount.
SELECT * FROM parsed_lines
WHERE is_expense AND fiscal_year IS NOT NULL
    AND source_file NOT IN (SELECT source_file FROM parsed_lines WHERE is_expense AND is_malformed)
