-- uses: cve_priorities
SELECT search_name, priority_rank, cve_id, ifnull(vendor || ' ' || product, '?') AS label,
    remediation, ssvc_decision, priority_reason
FROM (SELECT *, unnest(['all', 'filtered']) AS search_name FROM cve_priorities)
WHERE search_name = 'all' OR (vendor ILIKE '%OMBRE%' AND product ILIKE '%r_s%' AND year(published) >= 2020)
QUALIFY rank() OVER (PARTITION BY search_name ORDER BY priority_rank) <= 20
