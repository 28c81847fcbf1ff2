-- uses: consolidate_expenses
WITH stages (stage_no, stage_name, row_count, amount) AS (
    SELECT 1, 'ledger', count(*), sum(closing) FROM parsed_lines
    UNION ALL
    SELECT 2, 'expense_lines', count(*), sum(closing) FROM parsed_lines WHERE is_expense
    UNION ALL
    SELECT 3, 'accepted_lines', count(*), sum(closing) FROM accepted_lines
    UNION ALL
    SELECT 4, 'totals', count(*), sum(amount) FROM quarterly_expense_totals
    UNION ALL
    SELECT 5, 'registered', count(*), sum(amount) FROM quarterly_expense_totals
    WHERE reg_id IN (SELECT reg_id FROM registry_entries WHERE origin = 'rows')
    UNION ALL
    SELECT 6, 'facts', count(*), sum(amount) FROM consolidate_expenses
    WHERE legal_name IS NOT NULL AND length(tax_id) = 14
)
SELECT * REPLACE (coalesce(amount, 0)::DECIMAL(32, 2) AS amount) FROM stages
