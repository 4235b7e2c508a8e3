-- uses: decision_inputs, cve_profile, deadline_rules
SELECT *, try_cast(split_part(remediation, ' ', 1) AS INTEGER) AS remediation_days,
    suffix(remediation, 'investigation') AS forensic_investigation
FROM (
    SELECT cve_id, unnest(['no', 'yes']) AS publicly_exposed, unnest([if_internal, if_exposed]) AS remediation
    FROM decision_inputs NATURAL JOIN cve_profile NATURAL LEFT JOIN deadline_rules
)
