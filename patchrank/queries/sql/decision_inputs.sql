-- uses: cve_profile, vector_traits
SELECT cve_id,
    ['none', 'poc', 'active'][greatest(
        if(in_kev, 3, 1), if(has_exploit_reference, 2, 1), list_position(['none', 'poc', 'active'], ssvc_exploitation)
    )] AS exploitation,
    list_any_value([
        if(in_kev, 'kev', NULL),
        if(ssvc_exploitation IN ('poc', 'active'), 'cisa', NULL),
        if(has_exploit_reference, 'nvd exploit reference', 'no evidence')
    ]) AS exploitation_evidence,
    ifnull(ssvc_automatable, if(derived_automatable, 'yes', 'no')) AS automatable,
    if(ssvc_automatable NOTNULL, 'cisa', ifnull(vector_source, 'unknown')) AS automatable_source,
    ifnull(ssvc_technical_impact, if(derived_total_impact, 'total', 'partial')) AS technical_impact,
    if(ssvc_technical_impact NOTNULL, 'cisa', ifnull(vector_source, 'unknown')) AS technical_impact_source
FROM cve_profile NATURAL JOIN vector_traits
