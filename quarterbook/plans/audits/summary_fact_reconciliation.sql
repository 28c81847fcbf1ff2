-- uses: parsed_stage
SELECT destination, count(outcome) AS row_count, coalesce(sum(money), 0)::DECIMAL(32, 2) AS amount
FROM (
    VALUES ('both', true, true), ('summary_only', true, false),
        ('facts_only', false, true), ('neither', false, false)
) AS destinations (destination, in_summary, in_facts)
LEFT JOIN parsed_stage ON in_summary = (outcome = 'kept') AND in_facts = is_fact
GROUP BY destination
