-- uses: nvd_current, chosen_cvss
SELECT year, cves,
    (2000 * by_nvd + provided) // (2 * provided) / 1000 AS nvd_share,
    (2000 * by_cna + provided) // (2 * provided) / 1000 AS cna_share,
    (2000 * by_other + provided) // (2 * provided) / 1000 AS other_share,
    (2000 * (cves - scored) + cves) // (2 * cves) / 1000 AS unscored_share
FROM (
    SELECT year(published)::INTEGER AS year, count(*) AS cves, count(cvss3_score) AS scored,
        nullif(count(cvss3_provider), 0) AS provided,
        count(*) FILTER (cvss3_provider = 'nvd') AS by_nvd,
        count(*) FILTER (cvss3_provider = 'cna') AS by_cna,
        count(*) FILTER (cvss3_provider = 'other') AS by_other
    FROM nvd_current NATURAL LEFT JOIN chosen_cvss
    WHERE NOT is_rejected
    GROUP BY ALL
)
WHERE year >= 2018
