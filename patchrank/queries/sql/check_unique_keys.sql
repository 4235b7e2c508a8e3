SELECT table_name, array_to_string(key_values, '|') AS key_text, count(*) AS copies
FROM (
    SELECT 'nvd_records', [cve_id] FROM nvd_records
    UNION ALL SELECT 'kev_entries', [cve_id] FROM kev_entries
    UNION ALL SELECT 'epss_scores', [score_date::VARCHAR, cve_id] FROM epss_scores
    UNION ALL SELECT 'advisory_docs', [osv_id] FROM advisory_docs
    UNION ALL SELECT 'requirement_files', [asset, file] FROM requirement_files
    UNION ALL SELECT 'open_tickets', [number::VARCHAR] FROM open_tickets
) AS keyed (table_name, key_values)
GROUP BY table_name, key_values
HAVING copies > 1
