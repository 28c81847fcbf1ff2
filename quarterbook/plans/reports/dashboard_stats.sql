-- uses: located_expenses
WITH figures (section, item_key, legal_name, total, divisor) AS (
    SELECT 'total', NULL, NULL, coalesce(sum(amount), 0), 1 FROM expenses
    UNION ALL
    SELECT 'mean', NULL, NULL, coalesce(sum(amount), 0), greatest(count(*), 1) FROM expenses
    UNION ALL
    SELECT 'top_provider', tax_id, providers.legal_name, sum(amount), 1
    FROM expenses LEFT JOIN providers USING (tax_id) GROUP BY 2, 3
    UNION ALL
    SELECT 'top_state', state_code, NULL, sum(amount), 1 FROM located_expenses GROUP BY 2
)
SELECT section,
    (row_number() OVER (PARTITION BY section ORDER BY total DESC, item_key))::INTEGER AS rank_no,
    item_key, legal_name, total::DOUBLE / divisor AS amount
FROM figures
QUALIFY rank_no <= 5
