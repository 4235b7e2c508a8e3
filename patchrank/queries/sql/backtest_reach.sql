-- uses: backtest_dates, cve_profile, epss_history
SELECT decision_date, cve_id, date_added,
    CASE WHEN cve_id NOT IN (SELECT cve_id FROM cve_profile) THEN 'not in NVD or rejected'
        WHEN cve_id IN (SELECT cve_id FROM cve_profile WHERE published >= decision_date)
            THEN 'published after the decision date'
        WHEN cve_id IN (SELECT cve_id FROM epss_history WHERE score_date = decision_date) THEN 'rankable'
        ELSE 'not scored by EPSS that day' END AS reach
FROM backtest_dates JOIN kev_entries ON date_added BETWEEN decision_date AND window_end - 1
