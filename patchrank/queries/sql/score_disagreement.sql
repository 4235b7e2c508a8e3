-- uses: provided_scores, nvd_current
SELECT count(*) AS compared,
    count(*) FILTER (nvd <> cna) AS differ,
    count(*) FILTER (abs(nvd - cna) >= 1.0) AS differ_by_point,
    count(*) FILTER (least(nvd, cna) < 7 AND greatest(nvd, cna) >= 7) AS opposite_sides,
    differ / nullif(compared, 0) AS differ_share,
    differ_by_point / nullif(compared, 0) AS differ_by_point_share,
    opposite_sides / nullif(compared, 0) AS opposite_sides_share
FROM (
    SELECT max(base_score) FILTER (provider = 'nvd') AS nvd, max(base_score) FILTER (provider = 'cna') AS cna
    FROM provided_scores NATURAL JOIN nvd_current
    WHERE cvss_version = '3.1' AND NOT is_rejected
    GROUP BY cve_id
)
WHERE nvd + cna NOTNULL
