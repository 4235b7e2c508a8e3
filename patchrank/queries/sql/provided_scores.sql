-- uses: cvss_scores, current_records
SELECT s.*, if(source_type = 'Primary', 'nvd', if(source = source_identifier, 'cna', 'other')) AS provider
FROM cvss_scores AS s JOIN current_records USING (cve_id)
