-- uses: warehouse_full_refresh
SELECT unnest(['restarted', 'repeated']) AS phase, table_name, row_count, amount_total
FROM warehouse_full_refresh
UNION ALL
SELECT 'stopped', 'providers', count(*), NULL FROM providers
UNION ALL
SELECT 'stopped', 'expenses', count(*), coalesce(sum(amount), 0)::DECIMAL(32, 2) FROM expenses
UNION ALL
SELECT 'stopped', 'summary', 0, 0
