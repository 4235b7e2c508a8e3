-- uses: epss_history
SELECT score_date, loaded_at,
    (SELECT count(DISTINCT s.loaded_at) FROM epss_scores AS s WHERE s.score_date = h.score_date) AS loads,
    count(*) AS row_count, sum(epss) AS expected_exploited, max(epss) AS max_epss
FROM epss_history AS h
GROUP BY score_date, loaded_at
