-- uses: current_records
SELECT cve_id, source_identifier, published, last_modified, vuln_status,
    vuln_status = 'Rejected' AS is_rejected,
    regexp_replace(description_en, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS description,
    (
        SELECT coalesce(list(DISTINCT tag ORDER BY tag), [])
        FROM unnest(r.cve_tags) AS t (tagging), unnest(tagging.tags) AS u (tag)
        WHERE tag IS NOT NULL
    ) AS cve_tags,
    loaded_at
FROM current_records AS r
