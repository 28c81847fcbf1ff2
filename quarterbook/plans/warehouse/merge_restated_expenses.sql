-- uses: load_expense_facts
WITH live AS (
    SELECT reg_id, fiscal_year, fiscal_quarter, count(*) AS n, sum(amount) AS total
    FROM expenses GROUP BY ALL
), fresh AS (
    SELECT reg_id, fiscal_year, fiscal_quarter, count(*) AS n, sum(amount) AS total
    FROM load_expense_facts WHERE fiscal_quarter BETWEEN 1 AND 4 GROUP BY ALL
)
SELECT reg_id, fiscal_year, fiscal_quarter,
    coalesce(fresh.n, live.n) AS fact_rows,
    coalesce(fresh.total, live.total)::DECIMAL(32, 2) AS amount,
    live.total::DECIMAL(32, 2) AS previous_amount,
    CASE
        WHEN live.n IS NULL THEN 'inserted'
        WHEN fresh.n IS NULL THEN 'kept'
        WHEN fresh.total = live.total THEN 'confirmed'
        ELSE 'restated'
    END AS merge_action
FROM live FULL JOIN fresh USING (reg_id, fiscal_year, fiscal_quarter)
