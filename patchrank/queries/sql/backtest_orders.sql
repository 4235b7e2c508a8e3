-- uses: backtest_candidates
SELECT decision_date, cve_id, exploited, strategy,
    rank() OVER (PARTITION BY decision_date, strategy ORDER BY sort_keys, md5(cve_id)) AS rank,
    count(*) OVER (PARTITION BY decision_date, strategy) AS candidates
FROM (
    SELECT *,
        unnest(['random', 'cvss', 'epss', 'priority', 'track_star_first', 'timeline_first']) AS strategy,
        unnest([
            [], [milder], [-epss], [tier, -epss, milder], [decision, -epss], [deadline, tier, -epss, milder]
        ]::DOUBLE[][]) AS sort_keys
    FROM (
        SELECT *, ifnull(-cvss_score::DOUBLE, 99) AS milder,
            ifnull(list_position(['act', 'attend', 'track*'], ssvc_decision), 9) AS decision,
            least(decision, 3) AS tier,
            ifnull(list_position(['3 days & forensic investigation', '3 days', '14 days', '60 days'], remediation), 9)
                AS deadline
        FROM backtest_candidates
    )
)
