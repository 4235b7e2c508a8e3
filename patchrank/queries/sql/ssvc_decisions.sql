-- uses: decision_inputs, decision_rules
SELECT cve_id, unnest(['low', 'medium', 'high']) AS mission_impact, unnest(by_impact) AS ssvc_decision
FROM decision_inputs NATURAL LEFT JOIN decision_rules
