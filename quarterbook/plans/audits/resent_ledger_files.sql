WITH files AS (
    SELECT source_file, min(received_at) AS received_at, count(*) AS line_count,
        list_sort(list([reg_id, account_code, description, opening_amount, closing_amount])) AS lines
    FROM ledger_lines
    GROUP BY source_file
)
SELECT source_file,
    first_value(source_file) OVER (PARTITION BY lines ORDER BY received_at, source_file)
        AS original_file,
    line_count
FROM files
QUALIFY source_file <> original_file
