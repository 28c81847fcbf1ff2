-- uses: registry_entries, parsed_stage
WITH verdicts AS (
    SELECT 'registry_rows' AS table_name, MAP {
        'tax_id_missing': tax_id IS NULL,
        'tax_id_too_long': length(tax_id) > 14,
        'tax_id_repeated': tax_id IS NOT NULL AND row_number() OVER (PARTITION BY tax_id) > 1,
        'name_missing': legal_name IS NULL
    } AS broken
    FROM registry_entries WHERE origin = 'rows'
    UNION ALL
    SELECT 'staged_expenses', MAP {
        'reg_id_missing': filer IS NULL,
        'reg_id_too_long': length(filer) > 20,
        'name_missing': trimmed_name IS NULL,
        'tax_id_too_long': length(tax_digits) > 14,
        'year_invalid': year_no IS NULL,
        'quarter_invalid': coalesce(quarter_no, 0) NOT BETWEEN 1 AND 4,
        'amount_invalid': money IS NULL
    }
    FROM parsed_stage
    UNION ALL
    SELECT 'staged_summaries', MAP {
        'name_missing': coalesce(trim(legal_name, ' '), '') = '',
        'total_invalid': try_cast(
            regexp_extract(total_amount, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(22, 2)
        ) IS NULL
    }
    FROM staged_summaries
), rules (table_name, rule_name) AS (
    SELECT 'registry_rows',
        unnest(['tax_id_missing', 'tax_id_too_long', 'tax_id_repeated', 'name_missing'])
    UNION ALL
    SELECT 'staged_expenses', unnest([
        'reg_id_missing', 'reg_id_too_long', 'name_missing', 'tax_id_too_long',
        'year_invalid', 'quarter_invalid', 'amount_invalid'
    ])
    UNION ALL
    SELECT 'staged_summaries', unnest(['name_missing', 'total_invalid'])
)
SELECT table_name, rule_name, count(*) FILTER (broken[rule_name]) AS violations,
    count(broken) AS checked_rows
FROM rules LEFT JOIN verdicts USING (table_name)
GROUP BY ALL
