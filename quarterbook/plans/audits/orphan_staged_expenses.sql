-- uses: parsed_stage
SELECT tax_digits AS tax_id, count(*) AS staged_rows,
    coalesce(sum(money), 0)::DECIMAL(32, 2) AS amount,
    first(filer ORDER BY filer, trimmed_name) FILTER (trimmed_name IS NOT NULL) AS stub_reg_id,
    first(trimmed_name ORDER BY filer, trimmed_name) FILTER (trimmed_name IS NOT NULL) AS stub_name
FROM parsed_stage
WHERE length(tax_digits) = 14 AND tax_digits NOT IN (SELECT tax_id FROM providers)
GROUP BY tax_digits
