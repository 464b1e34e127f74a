-- Oracle in DuckDB SQL over views named after the tables. Java regular-expression
-- semantics are spelled out for RE2: '.' excludes line terminators and '\s'
-- includes the vertical tab.
SELECT name AS scientificName, CASE
        WHEN name IS NULL THEN NULL
        WHEN regexp_matches(name, 'BOLD:|OTU[_ ]?[0-9]') THEN 'OTU'
        WHEN regexp_matches(name, '(?:virus|viroid|phage)(?:[ \t\n\x0B\f\r]|$)') THEN 'VIRUS'
        WHEN regexp_matches(name, '^(?:[Uu][Nn][Kk][Nn][Oo][Ww][Nn]|[Uu][Nn][Pp][Ll][Aa][Cc][Ee][Dd]|[Ii][Nn][Cc][Ee][Rr][Tt][Aa][Ee])') THEN 'PLACEHOLDER'
        WHEN regexp_matches(name, '[^ \t\n\x0B\f\r][ \t\n\x0B\f\r]+(?:x|×)(?:[ \t\n\x0B\f\r]|$)') THEN 'HYBRID'
        WHEN regexp_matches(name, '(?s)^\p{Lu}\p{Ll}+.*[ \t\n\x0B\f\r](?:cf|aff|nr|sp)\.(?:[ \t\n\x0B\f\r]|$)') THEN 'INFORMAL'
        WHEN regexp_matches(name, '^\p{Lu}\p{Ll}+ \p{Ll}') THEN 'SCIENTIFIC'
        ELSE 'UNPARSED'
    END AS type
FROM (SELECT DISTINCT v_scientificname AS name FROM occurrence WHERE v_scientificname IS NOT NULL)
