-- uses: cve_profile, decision_inputs, ssvc_decisions, remediation_deadlines, priority_reasons
SELECT cve_id,
    row_number() OVER (
        ORDER BY NOT in_kev, list_position(['act', 'attend'], ssvc_decision), -epss, -cvss_score, published DESC, cve_id
    ) AS priority_rank,
    remediation, remediation_days, forensic_investigation, ssvc_decision, priority_reason,
    decision_inputs.* EXCLUDE (cve_id),
    in_kev, kev_ransomware, epss, epss_percentile, cvss_score, cvss_severity, cvss3_provider, vendor, product, published
FROM cve_profile
NATURAL JOIN decision_inputs
NATURAL JOIN ssvc_decisions
NATURAL JOIN remediation_deadlines
NATURAL JOIN priority_reasons
WHERE mission_impact = 'medium' AND publicly_exposed = 'yes'
