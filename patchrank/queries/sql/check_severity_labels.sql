-- uses: chosen_cvss, nvd_current
SELECT cve_id, cvss3_score, cvss3_severity, expected_severity
FROM chosen_cvss
NATURAL JOIN nvd_current
JOIN (VALUES (0.0, 0.0, 'NONE'), (0.1, 3.9, 'LOW'), (4.0, 6.9, 'MEDIUM'), (7.0, 8.9, 'HIGH'), (9.0, 10.0, 'CRITICAL'))
    AS labels (lowest, highest, expected_severity) ON cvss3_score BETWEEN lowest AND highest
WHERE NOT is_rejected AND cvss3_severity <> expected_severity
