-- uses: reference_entries
SELECT cve_id, count(*) AS reference_count,
    'Exploit' IN flatten(list(tags)) IS TRUE AS has_exploit_reference,
    'Patch' IN flatten(list(tags)) IS TRUE AS has_patch_reference,
    'Vendor Advisory' IN flatten(list(tags)) IS TRUE AS has_vendor_advisory
FROM reference_entries
GROUP BY cve_id
