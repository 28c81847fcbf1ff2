-- uses: parsed_lines
WITH balances AS (
    SELECT source_file, filer, code, sum(closing)::DECIMAL(32, 2) AS balance
    FROM parsed_lines WHERE closing IS NOT NULL GROUP BY ALL
)
SELECT source_file, filer AS reg_id, parent.code AS account_code, parent.balance AS stated_amount,
    sum(child.balance)::DECIMAL(32, 2) AS children_amount,
    (stated_amount - children_amount)::DECIMAL(32, 2) AS difference,
    count(*) AS child_accounts
FROM balances AS parent JOIN balances AS child USING (source_file, filer)
WHERE starts_with(child.code, parent.code) AND length(child.code) = length(parent.code) + 1
GROUP BY 1, 2, 3, 4
HAVING parent.balance <> sum(child.balance)
