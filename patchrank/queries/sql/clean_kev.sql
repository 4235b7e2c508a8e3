SELECT cve_id,
    regexp_replace(vendor_project, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS vendor,
    regexp_replace(product, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS product,
    regexp_replace(vulnerability_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS vulnerability_name,
    date_added, due_date,
    regexp_replace(short_description, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS short_description,
    regexp_replace(required_action, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS required_action,
    known_ransomware_use = 'Known' AS known_ransomware_use, cwes AS cwe_ids, catalog_version
FROM kev_entries
