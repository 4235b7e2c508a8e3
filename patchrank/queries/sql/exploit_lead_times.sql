-- uses: cve_profile, epss_history, ssvc_assessments
WITH counted AS (
    SELECT cve_id, score_date, epss, percentile, (percentile >= 0.9) IS TRUE AS high,
        row_number() OVER newest_first = 1 AS is_last, bool_and(high) OVER newest_first AS stays_high
    FROM epss_history JOIN kev_entries USING (cve_id)
    WHERE score_date < date_added
    WINDOW newest_first AS (PARTITION BY cve_id ORDER BY score_date DESC)
), warned AS (
    SELECT k.cve_id, date_added, (date_added - published::DATE)::INT AS days_to_listing,
        latest.score_date AS last_score_date, latest.epss AS last_epss, latest.percentile AS last_percentile,
        (SELECT min(score_date) FROM counted c WHERE c.cve_id = k.cve_id AND stays_high) AS high_since,
        (SELECT min(assessed_at::DATE) FROM ssvc_assessments a WHERE a.cve_id = k.cve_id AND role = 'CISA Coordinator'
            AND exploitation IN ('poc', 'active') AND assessed_at::DATE < date_added) AS assessed_on
    FROM kev_entries k
    LEFT JOIN cve_profile p ON p.cve_id = k.cve_id
    LEFT JOIN (FROM counted WHERE is_last) latest ON latest.cve_id = k.cve_id
)
SELECT *, (date_added - least(high_since, assessed_on))::INT AS warning_days FROM warned
