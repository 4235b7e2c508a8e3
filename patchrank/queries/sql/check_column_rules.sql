-- uses: epss_history, nvd_current, cvss_scores, ssvc_assessments, weakness_entries, reference_entries
SELECT 'known_ransomware_use' AS rule_name, count(*) AS checked,
    count(*) FILTER (known_ransomware_use NOT IN ('Known', 'Unknown')) AS violations FROM kev_entries
UNION ALL SELECT 'epss', count(*), count(*) FILTER (epss < 0 OR epss > 1) FROM epss_history
UNION ALL SELECT 'percentile', count(*), count(*) FILTER (percentile < 0 OR percentile > 1) FROM epss_history
UNION ALL SELECT 'vuln_status', count(*), count(*) FILTER (vuln_status NOT IN (
    'Received', 'Awaiting Analysis', 'Undergoing Analysis', 'Analyzed', 'Modified', 'Deferred', 'Rejected'
)) FROM nvd_current
UNION ALL SELECT 'cvss_version', count(*), count(*) FILTER (cvss_version NOT IN ('2.0', '3.0', '3.1', '4.0'))
    FROM cvss_scores
UNION ALL SELECT 'cvss_version_filled', count(*), count(*) - count(cvss_version) FROM cvss_scores
UNION ALL SELECT 'source_type', count(*), count(*) FILTER (source_type NOT IN ('Primary', 'Secondary')) FROM cvss_scores
UNION ALL SELECT 'base_score', count(*), count(*) FILTER (base_score < 0 OR base_score > 10) FROM cvss_scores
UNION ALL SELECT 'base_score_filled', count(*), count(*) - count(base_score) FROM cvss_scores
UNION ALL SELECT 'base_severity', count(*),
    count(*) FILTER (base_severity NOT IN ('NONE', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL')) FROM cvss_scores
UNION ALL SELECT 'exploitation', count(*), count(*) FILTER (exploitation NOT IN ('none', 'poc', 'active'))
    FROM ssvc_assessments
UNION ALL SELECT 'automatable', count(*), count(*) FILTER (automatable NOT IN ('yes', 'no')) FROM ssvc_assessments
UNION ALL SELECT 'technical_impact', count(*), count(*) FILTER (technical_impact NOT IN ('partial', 'total'))
    FROM ssvc_assessments
UNION ALL SELECT 'cwe_id_filled', count(*), count(*) - count(cwe_id) FROM weakness_entries
UNION ALL SELECT 'url_filled', count(*), count(*) - count(url) FROM reference_entries
