-- uses: backtest_candidates
SELECT year(decision_date)::INTEGER AS year,
    ifnull(ssvc_decision, 'undecided') AS ssvc_decision, ifnull(remediation, 'undecided') AS remediation,
    count(*) AS candidates, count(DISTINCT cve_id) AS cves, count(*) FILTER (c.exploited) AS exploited,
    avg(c.exploited::INTEGER) AS hit_rate, avg(epss) AS mean_epss
FROM backtest_candidates AS c
GROUP BY ALL
