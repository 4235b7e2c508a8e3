-- uses: current_records
SELECT cve_id,
    list(fields[1] || ':' || fields[2] ORDER BY fields[1] || ':' || fields[2]) AS products,
    count(*) AS product_count,
    first(fields[1] ORDER BY mentions DESC, fields) AS main_vendor,
    first(fields[2] ORDER BY mentions DESC, fields) AS main_product
FROM (
    SELECT cve_id, string_split(cpe || '::::', ':')[4:5] AS fields, count(*) AS mentions
    FROM current_records, unnest(cpes) AS c (cpe)
    WHERE cpe IS NOT NULL
    GROUP BY ALL
)
GROUP BY cve_id
