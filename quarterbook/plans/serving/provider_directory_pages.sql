SELECT *, (entry_no + 9) // 10 AS page_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY listing ORDER BY legal_name, tax_id) AS entry_no
    FROM (
        SELECT 'ALL' AS listing, tax_id, legal_name FROM providers
        UNION ALL
        SELECT status, tax_id, legal_name FROM providers WHERE status IN ('ATIVA', 'CANCELADA')
    )
)
