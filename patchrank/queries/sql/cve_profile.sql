-- uses: nvd_current, chosen_cvss, latest_ssvc, cve_products, cve_reference_flags, cve_weaknesses
-- uses: clean_kev, latest_epss
SELECT cve_id, published, last_modified, vuln_status, description, cve_tags, cvss_score, cvss_severity, cvss_family,
    cvss3_score, cvss3_severity, cvss3_vector, cvss3_provider, cvss3_sources_disagree,
    cvss4_score, cvss4_severity, cvss4_vector, cvss2_score, cvss2_vector,
    coalesce(cve_weaknesses.cwe_ids, clean_kev.cwe_ids, []) AS cwe_ids,
    if(date_added NOTNULL, clean_kev.vendor, main_vendor) AS vendor,
    if(date_added NOTNULL, clean_kev.product, main_product) AS product,
    ifnull(products, []) AS products,
    date_added NOTNULL AS in_kev, date_added AS kev_date_added, due_date AS kev_due_date,
    known_ransomware_use IS TRUE AS kev_ransomware,
    has_exploit_reference IS TRUE AS has_exploit_reference, has_patch_reference IS TRUE AS has_patch_reference,
    ssvc_exploitation, ssvc_automatable, ssvc_technical_impact, ssvc_assessed_at, epss, epss_percentile, epss_date
FROM nvd_current
LEFT JOIN clean_kev USING (cve_id)
LEFT JOIN cve_weaknesses USING (cve_id)
NATURAL LEFT JOIN chosen_cvss
NATURAL LEFT JOIN latest_ssvc
NATURAL LEFT JOIN cve_products
NATURAL LEFT JOIN cve_reference_flags
NATURAL LEFT JOIN latest_epss
WHERE NOT is_rejected
