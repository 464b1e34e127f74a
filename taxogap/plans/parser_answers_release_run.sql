-- Oracle in DuckDB SQL over views named after the tables. Java regular-expression
-- semantics are spelled out for RE2: '.' excludes line terminators and '\s'
-- includes the vertical tab.
WITH
screened_before AS (
    SELECT o.*, v.Concept AS publisher_rank
    FROM occurrence_previous o
    JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
    WHERE list_contains(o.issue, 'TAXON_MATCH_HIGHERRANK')
      AND regexp_matches(o.v_scientificname, '^[A-Za-z0-9_]{4,} [A-Za-z0-9_]{4,}(?:$|[^\p{L}\p{Nd}\p{Mn}_])')
      AND o.kingdom IN ('Animalia', 'Plantae', 'Fungi')
      AND o.basisofrecord NOT IN ('FOSSIL_SPECIMEN', 'MATERIAL_SAMPLE')
      AND NOT (regexp_matches(o.v_scientificname, 'BOLD|gen[^\n\r\x{85}\x{2028}\x{2029}]|Mystery mystery|Sonus naturalis|sp[^\n\r\x{85}\x{2028}\x{2029}]|SDJB|[ \t\n\x0B\f\r]sp|VOB|indet|uncultured |environmental sample|INCERTAE|Unplaced|Unknown'))
      AND v.Concept = 'SPECIES'
      AND NOT contains(o.taxonrank, 'GENUS')
      AND NOT contains(o.taxonrank, 'SPECIES')
),
screened AS (
    SELECT o.*, v.Concept AS publisher_rank
    FROM occurrence o
    JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
    WHERE list_contains(o.issue, 'TAXON_MATCH_HIGHERRANK')
      AND regexp_matches(o.v_scientificname, '^[A-Za-z0-9_]{4,} [A-Za-z0-9_]{4,}(?:$|[^\p{L}\p{Nd}\p{Mn}_])')
      AND o.kingdom IN ('Animalia', 'Plantae', 'Fungi')
      AND o.basisofrecord NOT IN ('FOSSIL_SPECIMEN', 'MATERIAL_SAMPLE')
      AND NOT (regexp_matches(o.v_scientificname, 'BOLD|gen[^\n\r\x{85}\x{2028}\x{2029}]|Mystery mystery|Sonus naturalis|sp[^\n\r\x{85}\x{2028}\x{2029}]|SDJB|[ \t\n\x0B\f\r]sp|VOB|indet|uncultured |environmental sample|INCERTAE|Unplaced|Unknown'))
      AND v.Concept = 'SPECIES'
      AND NOT contains(o.taxonrank, 'GENUS')
      AND NOT contains(o.taxonrank, 'SPECIES')
),
names AS (
    SELECT DISTINCT '20251015' AS release_date, v_scientificname FROM (SELECT kingdom, phylum, class, order_, family, v_kingdom, v_phylum, v_class, v_order, v_family, v_genus, kingdomkey, phylumkey, orderkey, classkey, familykey, scientificname, v_scientificname, publisher_rank, taxonrank FROM screened_before GROUP BY ALL HAVING count(*) > 10)
    UNION ALL
    SELECT DISTINCT '20260410' AS release_date, v_scientificname FROM (SELECT kingdom, phylum, class, order_, family, v_kingdom, v_phylum, v_class, v_order, v_family, v_genus, kingdomkey, phylumkey, orderkey, classkey, familykey, scientificname, v_scientificname, publisher_rank, taxonrank FROM screened GROUP BY ALL HAVING count(*) > 10)
),
verdicts AS (
    SELECT scientificName, count(*)::BIGINT AS answers, bool_or(type IN ('SCIENTIFIC', 'INFORMAL')) AS wanted
    FROM (SELECT DISTINCT * FROM parsed_name) GROUP BY scientificName
)
SELECT release_date, n.v_scientificname,
       CASE WHEN answers IS NULL THEN 'UNANSWERED'
            WHEN release_date = '20260410' AND n.v_scientificname IN (SELECT v_scientificname FROM names WHERE release_date = '20251015') THEN 'STORED'
            ELSE 'ANSWERED' END AS source,
       coalesce(answers, 0) AS answers, coalesce(wanted, false) AS wanted
FROM names n LEFT JOIN verdicts v ON n.v_scientificname = v.scientificName
