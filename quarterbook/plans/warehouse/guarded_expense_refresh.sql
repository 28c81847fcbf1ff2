-- uses: consolidate_expenses
WITH candidates AS (
    SELECT *, fiscal_quarter NOT IN (1, 2, 3, 4) OR length(reg_id) > 20 AS violates
    FROM consolidate_expenses
    WHERE legal_name IS NOT NULL AND length(tax_id) = 14
), decision AS (
    SELECT coalesce(NOT bool_or(violates), false) AS published FROM candidates
), facts AS (
    SELECT fiscal_year, fiscal_quarter, amount, violates, (FROM decision) AS is_live FROM candidates
    UNION ALL
    SELECT fiscal_year, fiscal_quarter, amount, NULL, NOT (FROM decision) FROM expenses
)
SELECT fiscal_year, fiscal_quarter,
    count(violates) AS candidate_rows,
    count(*) FILTER (violates) AS violating_rows,
    count(*) FILTER (is_live) AS live_rows,
    coalesce(sum(amount) FILTER (is_live), 0)::DECIMAL(32, 2) AS live_amount,
    (FROM decision) AS published
FROM facts
GROUP BY 1, 2
