-- uses: epss_history
SELECT score_date, count(*) AS row_count,
    CASE WHEN score_date >= max(score_date) OVER () - 35 THEN 'recent'
        WHEN rank() OVER (PARTITION BY last_day(score_date) ORDER BY score_date) = 1 THEN 'monthly'
        ELSE 'removed' END AS outcome
FROM epss_history
GROUP BY score_date
