-- uses: parsed_lines
SELECT coalesce(code, '') AS account_code, count(*) AS line_count,
    count(*) FILTER (is_expense) AS matched_lines,
    count(*) FILTER (NOT is_expense AND regexp_matches(
        translate(description, 'Êêaceinorstv', 'EEACEINORSTV'), 'EVENTOS|SINISTROS|ASSISTENC'
    )) AS accent_missed_lines,
    coalesce(sum(closing) FILTER (is_expense), 0)::DECIMAL(32, 2) AS matched_amount
FROM parsed_lines
GROUP BY code
