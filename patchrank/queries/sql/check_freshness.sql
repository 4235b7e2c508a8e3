SELECT *, date_sub('second', last_loaded_at, checked_at) AS age_seconds,
    CASE WHEN age_seconds ISNULL OR age_seconds > 7 * 86400 THEN 'error'
        WHEN age_seconds > 2 * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT table_name, unnest(['2025-09-16 20:00', '2025-09-20 18:00']::TIMESTAMP[]) AS checked_at, last_loaded_at
    FROM (
        SELECT 'kev_entries', max(loaded_at) FROM kev_entries
        UNION ALL SELECT 'epss_scores', max(loaded_at) FROM epss_scores
        UNION ALL SELECT 'nvd_records', max(loaded_at) FROM nvd_records
    ) AS loads (table_name, last_loaded_at)
)
