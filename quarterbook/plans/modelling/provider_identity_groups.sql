-- uses: registry_entries, validate_tax_ids
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT tax_id, reg_id FROM registry_entries
    WHERE origin = 'rows' AND tax_id IN (SELECT tax_digits FROM validate_tax_ids WHERE verdict = 'valid')
), reached (tax_id, other) AS (
    SELECT tax_id, tax_id FROM holdings
    UNION
    SELECT reached.tax_id, far.tax_id
    FROM reached
    JOIN holdings AS near ON near.tax_id = other
    JOIN holdings AS far ON far.reg_id = near.reg_id
), members AS (
    SELECT tax_id, min(other) AS group_id, count(*) AS group_tax_ids FROM reached GROUP BY tax_id
)
SELECT * FROM members
JOIN (
    SELECT group_id, count(DISTINCT reg_id) AS group_reg_ids
    FROM members JOIN holdings USING (tax_id) GROUP BY group_id
) USING (group_id)
