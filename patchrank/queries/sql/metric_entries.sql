-- uses: current_records
SELECT cve_id, source_identifier, list_name, unnest(json_extract(metrics -> list_name, '$[*]')) AS entry
FROM (SELECT *, unnest(json_keys(metrics)) AS list_name FROM current_records)
