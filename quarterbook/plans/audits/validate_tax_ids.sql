WITH counted AS (
    SELECT source_table, regexp_replace(coalesce(tax_id, ''), '\D', '', 'g') AS tax_digits,
        count(*) AS row_count
    FROM (
        SELECT 'registry_rows' AS source_table, tax_id FROM registry_rows
        UNION ALL
        SELECT 'staged_expenses', tax_id FROM staged_expenses
    )
    GROUP BY 1, 2
), summed AS (
    -- Read from the right, the weights run from 2 to 9 and start again.
    SELECT *, [
        list_sum([try_cast(tax_digits[n - i] AS INTEGER) * (2 + i % 8) FOR i IN range(n)]) % 11
        FOR n IN [12, 13]
    ] AS remainders
    FROM counted
)
SELECT source_table, tax_digits,
    CASE
        WHEN tax_digits = '' THEN 'missing'
        WHEN length(tax_digits) <> 14 THEN 'wrong_length'
        WHEN replace(tax_digits, tax_digits[1], '') = '' THEN 'same_digits'
        WHEN tax_digits[13:14] = array_to_string([if(r < 2, 0, 11 - r) FOR r IN remainders], '')
            THEN 'valid'
        ELSE 'bad_check_digit'
    END AS verdict,
    row_count
FROM summed
