-- The remediation deadline on internal and on exposed systems.
SELECT * FROM (VALUES
    (false, 'no', 'partial', 'fix on system upgrade', '60 days'),
    (false, 'no', 'total', 'fix on system upgrade', '14 days'),
    (false, 'yes', 'partial', '60 days', '14 days'),
    (false, 'yes', 'total', '60 days', '3 days'),
    (true, 'no', 'partial', '14 days', '14 days'),
    (true, 'no', 'total', '14 days', '3 days & forensic investigation'),
    (true, 'yes', 'partial', '14 days', '3 days'),
    (true, 'yes', 'total', '3 days & forensic investigation', '3 days & forensic investigation')
) AS rules (in_kev, automatable, technical_impact, if_internal, if_exposed)
