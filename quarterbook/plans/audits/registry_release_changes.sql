-- uses: registry_providers
WITH compared AS (
    SELECT tax_id,
        CASE WHEN a.origin IS NULL THEN 'added' WHEN b.origin IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        concat_ws(',',
            if(a.reg_id IS DISTINCT FROM b.reg_id, 'reg_id', NULL),
            if(a.legal_name IS DISTINCT FROM b.legal_name, 'legal_name', NULL),
            if(a.category IS DISTINCT FROM b.category, 'category', NULL),
            if(a.state_code IS DISTINCT FROM b.state_code, 'state_code', NULL),
            if(a.status IS DISTINCT FROM b.status, 'status', NULL)
        ) AS differences,
        a.status AS old_status, b.status AS new_status
    FROM (FROM registry_providers WHERE origin = 'rows') AS a
    FULL JOIN (FROM registry_providers WHERE origin = 'files') AS b USING (tax_id)
)
SELECT tax_id, change_kind, if(change_kind = 'changed', differences, '') AS changed_fields,
    old_status, new_status
FROM compared
WHERE differences <> ''
