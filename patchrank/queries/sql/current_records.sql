SELECT DISTINCT ON (cve_id) * REPLACE (CASE WHEN json_valid(metrics) THEN metrics::JSON END AS metrics)
FROM nvd_records
ORDER BY cve_id, last_modified DESC, loaded_at DESC
