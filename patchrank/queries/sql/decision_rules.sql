-- The SSVC decision at low, medium and high mission impact.
SELECT * FROM (VALUES
    ('none', 'no', 'partial', ['track', 'track', 'track']),
    ('none', 'no', 'total', ['track', 'track', 'track*']),
    ('none', 'yes', 'partial', ['track', 'track', 'attend']),
    ('none', 'yes', 'total', ['track', 'track', 'attend']),
    ('poc', 'no', 'partial', ['track', 'track', 'track*']),
    ('poc', 'no', 'total', ['track', 'track*', 'attend']),
    ('poc', 'yes', 'partial', ['track', 'track', 'attend']),
    ('poc', 'yes', 'total', ['track', 'track*', 'attend']),
    ('active', 'no', 'partial', ['track', 'track', 'attend']),
    ('active', 'no', 'total', ['track', 'attend', 'act']),
    ('active', 'yes', 'partial', ['attend', 'attend', 'act']),
    ('active', 'yes', 'total', ['attend', 'act', 'act'])
) AS rules (exploitation, automatable, technical_impact, by_impact)
