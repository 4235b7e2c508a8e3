-- uses: nvd_current, chosen_cvss
SELECT cve_id, vector_source,
    list_has_all(tokens, to_automate) AS derived_automatable,
    list_has_all(tokens, to_control) AS derived_total_impact
FROM (
    SELECT cve_id,
        CASE WHEN cvss3_vector NOTNULL THEN 'cvss3' WHEN cvss4_vector NOTNULL THEN 'cvss4'
            WHEN cvss2_vector NOTNULL THEN 'cvss2' END AS vector_source,
        string_split(coalesce(cvss3_vector, cvss4_vector, cvss2_vector), '/') AS tokens
    FROM nvd_current LEFT JOIN chosen_cvss USING (cve_id)
    WHERE NOT is_rejected
)
LEFT JOIN (VALUES
    ('cvss3', ['AV:N', 'AC:L', 'PR:N', 'UI:N'], ['C:H', 'I:H']),
    ('cvss4', ['AV:N', 'AC:L', 'AT:N', 'PR:N', 'UI:N'], ['VC:H', 'VI:H']),
    ('cvss2', ['AV:N', 'AC:L', 'Au:N'], ['C:C', 'I:C'])
) AS needed (vector_source, to_automate, to_control) USING (vector_source)
