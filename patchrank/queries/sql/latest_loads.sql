SELECT source, loaded_at, max(version) AS version, count(*) AS files, sum(row_count)::BIGINT AS row_count
FROM (SELECT DISTINCT * FROM load_log)
GROUP BY source, loaded_at
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source)
