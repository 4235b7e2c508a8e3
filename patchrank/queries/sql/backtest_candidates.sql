-- uses: backtest_dates, epss_history, cve_profile, vector_traits, decision_rules, deadline_rules
SELECT decision_date, cve_id, epss, cvss_score, exploitation, automatable, technical_impact,
    by_impact[2] AS ssvc_decision, if_exposed AS remediation, kev_date_added,
    (kev_date_added < window_end) IS TRUE AS exploited
FROM (
    SELECT decision_date, window_end, cve_id, epss_history.epss, cvss_score, kev_date_added, false AS in_kev,
        ssvc_assessed_at < decision_date::TIMESTAMP AS assessed,
        if(assessed AND ssvc_exploitation IN ('poc', 'active'), ssvc_exploitation, 'none') AS exploitation,
        if(assessed, ssvc_automatable, if(derived_automatable, 'yes', 'no')) AS automatable,
        if(assessed, ssvc_technical_impact, if(derived_total_impact, 'total', 'partial')) AS technical_impact
    FROM backtest_dates
    JOIN epss_history ON score_date = decision_date
    JOIN cve_profile USING (cve_id)
    JOIN vector_traits USING (cve_id)
    WHERE published < decision_date::TIMESTAMP AND (kev_date_added < decision_date) IS NOT TRUE
)
NATURAL LEFT JOIN decision_rules
NATURAL LEFT JOIN deadline_rules
