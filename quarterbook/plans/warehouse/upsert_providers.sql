-- uses: registry_providers
WITH merged AS (
    SELECT tax_id,
        coalesce(fresh.reg_id, live.reg_id) AS reg_id,
        coalesce(fresh.legal_name, live.legal_name) AS legal_name,
        coalesce(fresh.category, live.category) AS category,
        coalesce(fresh.state_code, live.state_code) AS state_code,
        if(live.status = 'ATIVA', 'ATIVA', coalesce(fresh.status, live.status)) AS status
    FROM providers AS live
    FULL JOIN (FROM registry_providers WHERE origin = 'rows') AS fresh USING (tax_id)
)
SELECT *,
    CASE
        WHEN tax_id NOT IN (SELECT tax_id FROM providers) THEN 'inserted'
        WHEN tax_id IN (SELECT tax_id FROM (FROM merged EXCEPT FROM providers)) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM merged
