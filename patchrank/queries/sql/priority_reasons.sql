-- uses: decision_inputs, cve_profile
SELECT cve_id, ifnull(list_aggregate([
    if(in_kev, 'exploited in the wild (KEV' || if(kev_ransomware, ', ransomware)', ')'), NULL),
    if(NOT in_kev AND exploitation = 'poc', format('public exploit ({})', exploitation_evidence), NULL),
    if(automatable = 'yes', 'automatable', NULL),
    if(technical_impact = 'total', 'total control', NULL),
    format('EPSS {:.1f}%', floor(epss * 1000) / 10),
    'CVSS ' || cvss_score
], 'string_agg', '; '), '') AS priority_reason
FROM decision_inputs NATURAL JOIN cve_profile
