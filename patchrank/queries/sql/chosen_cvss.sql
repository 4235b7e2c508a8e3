-- uses: provided_scores
WITH winners AS (
    SELECT DISTINCT ON (cve_id, cvss_version[1]) *, cvss_version[1] AS digit
    FROM provided_scores
    WHERE cvss_version IN ('2.0', '3.0', '3.1', '4.0')
    ORDER BY list_position(['nvd', 'cna', 'other'], provider), cvss_version DESC, base_score DESC, vector, base_severity
), scored AS (
    SELECT cve_id,
        max(base_score) FILTER (cvss_version = '3.1' AND provider = 'nvd')
            <> max(base_score) FILTER (cvss_version = '3.1' AND provider = 'cna') AS disagree
    FROM provided_scores
    GROUP BY cve_id
)
SELECT s.cve_id,
    v3.base_score AS cvss3_score, v3.base_severity AS cvss3_severity, v3.vector AS cvss3_vector,
    v3.provider AS cvss3_provider,
    v4.base_score AS cvss4_score, v4.base_severity AS cvss4_severity, v4.vector AS cvss4_vector,
    v4.provider AS cvss4_provider,
    v2.base_score AS cvss2_score, v2.base_severity AS cvss2_severity, v2.vector AS cvss2_vector,
    disagree AS cvss3_sources_disagree,
    coalesce(cvss3_score, cvss4_score, cvss2_score) AS cvss_score,
    coalesce(cvss3_severity, cvss4_severity, cvss2_severity) AS cvss_severity,
    CASE cvss_score WHEN cvss3_score THEN '3' WHEN cvss4_score THEN '4' WHEN cvss2_score THEN '2' END AS cvss_family
FROM scored AS s
LEFT JOIN winners AS v3 ON v3.cve_id = s.cve_id AND v3.digit = '3'
LEFT JOIN winners AS v4 ON v4.cve_id = s.cve_id AND v4.digit = '4'
LEFT JOIN winners AS v2 ON v2.cve_id = s.cve_id AND v2.digit = '2'
