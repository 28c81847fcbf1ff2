-- uses: parsed_lines
WITH accounts AS (
    SELECT DISTINCT filer, fiscal_year, fiscal_quarter, code FROM parsed_lines
), headings AS (
    SELECT DISTINCT filer, fiscal_year, fiscal_quarter, parent.code, true AS is_heading
    FROM accounts AS parent JOIN accounts AS child USING (filer, fiscal_year, fiscal_quarter)
    WHERE child.code <> parent.code AND starts_with(child.code, parent.code)
)
SELECT filer AS reg_id, fiscal_year, fiscal_quarter,
    coalesce(sum(closing), 0)::DECIMAL(32, 2) AS keyword_amount,
    coalesce(sum(closing) FILTER (is_heading IS NULL), 0)::DECIMAL(32, 2) AS leaf_amount,
    count(is_heading) AS heading_lines
FROM parsed_lines LEFT JOIN headings USING (filer, fiscal_year, fiscal_quarter, code)
WHERE is_expense AND filer IS NOT NULL AND fiscal_year IS NOT NULL
GROUP BY 1, 2, 3
