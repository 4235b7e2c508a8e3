-- uses: cve_priorities
SELECT priority_rank, cve_id, vendor, product, remediation, ssvc_decision, priority_reason
FROM cve_priorities
WHERE priority_rank - (SELECT count(*) FROM cve_priorities WHERE in_kev) BETWEEN 1 AND 100
