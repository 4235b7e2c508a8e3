-- uses: nvd_current
SELECT *
FROM (SELECT count(*) AS kev_rows, max(catalog_version) AS kev_version FROM kev_entries)
POSITIONAL JOIN (
    SELECT count(DISTINCT score_date) AS epss_days, min(score_date) AS epss_first_day, max(score_date) AS epss_last_day
    FROM epss_scores
)
POSITIONAL JOIN (SELECT count(*) AS nvd_cves, count(*) FILTER (NOT is_rejected) AS live_cves FROM nvd_current)
POSITIONAL JOIN (SELECT max(covered_until) AS nvd_covered_until FROM nvd_syncs)
POSITIONAL JOIN (SELECT max(loaded_at) AS updated_at FROM load_log)
