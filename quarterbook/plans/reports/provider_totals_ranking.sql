SELECT tax_id, legal_name, total_amount, fact_rows,
    row_number() OVER by_size AS rank_no,
    (sum(total_amount) OVER by_size)::DECIMAL(32, 2) AS running_amount
FROM (
    SELECT tax_id, sum(amount)::DECIMAL(32, 2) AS total_amount, count(*) AS fact_rows
    FROM expenses WHERE tax_id IS NOT NULL GROUP BY tax_id
)
LEFT JOIN providers USING (tax_id)
WINDOW by_size AS (ORDER BY total_amount DESC, tax_id)
