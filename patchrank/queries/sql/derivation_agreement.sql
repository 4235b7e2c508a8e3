-- uses: cve_profile, vector_traits
SELECT *, agreeing / nullif(compared, 0) AS agreement
FROM (
    SELECT unnest(['automatable', 'technical_impact', 'exploitation']) AS input_name,
        unnest([count(a), count(t), count(e)]) AS compared,
        unnest([count(*) FILTER (a), count(*) FILTER (t), count(*) FILTER (e)]) AS agreeing
    FROM (
        SELECT ssvc_automatable = ['no', 'yes'][derived_automatable::INTEGER + 1] AS a,
            ssvc_technical_impact = ['partial', 'total'][derived_total_impact::INTEGER + 1] AS t,
            ssvc_exploitation = if(in_kev, 'active', if(has_exploit_reference, 'poc', 'none')) AS e
        FROM cve_profile NATURAL JOIN vector_traits
    )
)
