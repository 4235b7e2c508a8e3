-- uses: weakness_entries
SELECT cve_id, list(DISTINCT cwe_id ORDER BY cwe_id) AS cwe_ids FROM weakness_entries WHERE is_specific GROUP BY ALL
