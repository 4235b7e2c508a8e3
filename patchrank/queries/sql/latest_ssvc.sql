-- uses: ssvc_assessments
SELECT DISTINCT ON (cve_id) cve_id, assessed_at AS ssvc_assessed_at, exploitation AS ssvc_exploitation,
    automatable AS ssvc_automatable, technical_impact AS ssvc_technical_impact
FROM ssvc_assessments
WHERE role = 'CISA Coordinator'
ORDER BY cve_id, assessed_at DESC, exploitation, automatable, technical_impact
