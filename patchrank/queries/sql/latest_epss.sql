-- uses: epss_history
SELECT cve_id, epss, percentile AS epss_percentile, score_date AS epss_date, model_version AS epss_model_version
FROM epss_history
QUALIFY score_date = max(score_date) OVER ()
