-- Oracle in DuckDB SQL over views named after the tables.
-- Terms are Java regular expressions; '.' and '\s' are spelled out for RE2.
WITH terms(term, rx) AS (VALUES
    ('BOLD', 'BOLD'), ('gen.', 'gen[^\n\r\x{85}\x{2028}\x{2029}]'), ('Mystery mystery', 'Mystery mystery'),
    ('Sonus naturalis', 'Sonus naturalis'), ('sp.', 'sp[^\n\r\x{85}\x{2028}\x{2029}]'), ('SDJB', 'SDJB'), ('\ssp', '[ \t\n\x0B\f\r]sp'),
    ('VOB', 'VOB'), ('indet', 'indet'), ('uncultured ', 'uncultured '), ('environmental sample', 'environmental sample'),
    ('INCERTAE', 'INCERTAE'), ('Unplaced', 'Unplaced'), ('Unknown', 'Unknown'))
SELECT t.term, count(o.v_scientificname)::BIGINT AS records, count(DISTINCT o.v_scientificname)::BIGINT AS names
FROM terms t LEFT JOIN occurrence o ON o.v_scientificname IS NOT NULL AND regexp_matches(o.v_scientificname, t.rx)
GROUP BY t.term
