-- Oracle in DuckDB SQL over views named after the tables: the history after merging the
-- previous and then the current release's candidate names.
WITH prev_screened AS (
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
)
, prev_candidates AS (
    SELECT kingdom, phylum, class, order_, family, v_kingdom, v_phylum, v_class, v_order, v_family, v_genus, kingdomkey, phylumkey, orderkey, classkey, familykey, scientificname AS interpreted_scientificname, v_scientificname, publisher_rank, taxonrank,
           count(*)::BIGINT AS occ_count,
           count(DISTINCT datasetkey)::BIGINT AS n_dataset,
           count(DISTINCT publishingorgkey)::BIGINT AS n_publisher,
           coalesce(string_agg(DISTINCT datasetkey, ';' ORDER BY datasetkey), '') AS datasetkeys
    FROM prev_screened
    GROUP BY ALL
    HAVING count(*) > 10
),
cur_screened AS (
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
, cur_candidates AS (
    SELECT kingdom, phylum, class, order_, family, v_kingdom, v_phylum, v_class, v_order, v_family, v_genus, kingdomkey, phylumkey, orderkey, classkey, familykey, scientificname AS interpreted_scientificname, v_scientificname, publisher_rank, taxonrank,
           count(*)::BIGINT AS occ_count,
           count(DISTINCT datasetkey)::BIGINT AS n_dataset,
           count(DISTINCT publishingorgkey)::BIGINT AS n_publisher,
           coalesce(string_agg(DISTINCT datasetkey, ';' ORDER BY datasetkey), '') AS datasetkeys
    FROM cur_screened
    GROUP BY ALL
    HAVING count(*) > 10
),
p AS (SELECT v_scientificname, sum(occ_count) AS occ FROM prev_candidates GROUP BY v_scientificname),
c AS (SELECT v_scientificname, sum(occ_count) AS occ FROM cur_candidates GROUP BY v_scientificname)
SELECT coalesce(p.v_scientificname, c.v_scientificname) AS v_scientificname,
       CASE WHEN p.v_scientificname IS NOT NULL THEN 'previous' ELSE 'current' END AS first_release,
       CASE WHEN c.v_scientificname IS NOT NULL THEN 'current' ELSE 'previous' END AS last_release,
       coalesce(c.occ, p.occ)::BIGINT AS occ_count,
       c.v_scientificname IS NOT NULL AS wanted_now
FROM p FULL OUTER JOIN c ON p.v_scientificname = c.v_scientificname
