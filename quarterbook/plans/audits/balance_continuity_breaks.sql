-- uses: parsed_lines
WITH balances AS (
    SELECT filer, code, fiscal_year, fiscal_quarter,
        sum(opening)::DECIMAL(32, 2) AS opened, sum(closing)::DECIMAL(32, 2) AS closed
    FROM parsed_lines WHERE fiscal_quarter BETWEEN 1 AND 4 GROUP BY ALL
)
SELECT filer AS reg_id, code AS account_code, fiscal_year, now.fiscal_quarter,
    now.opened AS opening_amount, ago.closed AS previous_closing,
    (now.opened - ago.closed)::DECIMAL(32, 2) AS difference
FROM balances AS now JOIN balances AS ago USING (filer, code, fiscal_year)
WHERE now.fiscal_quarter = ago.fiscal_quarter + 1 AND now.opened <> ago.closed
