-- uses: nvd_current
SELECT cve_id, date_added, if(is_rejected, 'rejected', 'no_record') AS reason
FROM kev_entries LEFT JOIN nvd_current USING (cve_id)
WHERE is_rejected IS NOT FALSE
