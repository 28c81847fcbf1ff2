-- uses: load_provider_dimension, load_expense_facts, load_summary_table
WITH versions (table_name, published, row_count, tax_ids, amount_total) AS (
    SELECT 'providers', false, count(*), count(DISTINCT tax_id), NULL FROM providers
    UNION ALL
    SELECT 'expenses', false, count(*), count(DISTINCT tax_id), coalesce(sum(amount), 0) FROM expenses
    UNION ALL
    SELECT 'summary', false, 0, NULL, 0
    UNION ALL
    SELECT 'providers', true, count(*), count(DISTINCT tax_id), NULL FROM load_provider_dimension
    UNION ALL
    SELECT 'expenses', true, count(*), count(DISTINCT tax_id), coalesce(sum(amount), 0)
    FROM load_expense_facts
    UNION ALL
    SELECT 'summary', true, count(*), NULL, coalesce(sum(total_amount), 0) FROM load_summary_table
), faults AS (
    SELECT 1 FROM load_expense_facts WHERE fiscal_quarter NOT IN (1, 2, 3, 4) OR length(reg_id) > 20
    UNION ALL
    SELECT 1 FROM load_provider_dimension WHERE length(reg_id) > 20
)
SELECT * REPLACE (amount_total::DECIMAL(32, 2) AS amount_total)
FROM versions
WHERE published = (SELECT count(*) = 0 FROM faults)
