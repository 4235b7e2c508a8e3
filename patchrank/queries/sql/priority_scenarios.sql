-- uses: ssvc_decisions, remediation_deadlines
SELECT mission_impact, publicly_exposed,
    ifnull(ssvc_decision, 'undecided') AS ssvc_decision, ifnull(remediation, 'undecided') AS remediation,
    count(*) AS cves, count(date_added) AS in_kev
FROM ssvc_decisions NATURAL JOIN remediation_deadlines NATURAL LEFT JOIN kev_entries
GROUP BY ALL
