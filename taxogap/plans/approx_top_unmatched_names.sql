-- Oracle in DuckDB SQL over views named after the tables: the 100 most frequent screened
-- names with exact counts, ties broken by name.
WITH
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
)

, counts AS (SELECT v_scientificname, count(*)::BIGINT AS est_records FROM screened GROUP BY v_scientificname)
SELECT v_scientificname, est_records,
       row_number() OVER (ORDER BY est_records DESC, v_scientificname ASC)::INTEGER AS rank
FROM counts
ORDER BY est_records DESC, v_scientificname ASC
LIMIT 100
