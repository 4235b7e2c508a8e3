SELECT min(score_date) AS decision_date, min(score_date) + 30 AS window_end
FROM epss_scores
GROUP BY last_day(score_date)
HAVING year(decision_date) >= 2022 AND window_end <= ANY (SELECT date_added FROM kev_entries)
