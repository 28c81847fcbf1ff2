-- uses: registry_entries
SELECT reg_id, tax_id, legal_name, category, state_code, status,
    coalesce(mended[3] <> fields[3] OR mended[5] <> fields[5], false) AS was_repaired
FROM registry_entries
WHERE origin = 'rows'
