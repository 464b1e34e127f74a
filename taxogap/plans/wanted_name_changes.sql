-- Oracle in DuckDB SQL over views named after the tables: wanted names of the previous and
-- the current release compared by name.
WITH p_screened AS (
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
, p_candidates AS (
    SELECT kingdom, phylum, class, order_, family, v_kingdom, v_phylum, v_class, v_order, v_family, v_genus, kingdomkey, phylumkey, orderkey, classkey, familykey, scientificname AS interpreted_scientificname, v_scientificname, publisher_rank, taxonrank,
           count(*)::BIGINT AS occ_count,
           count(DISTINCT datasetkey)::BIGINT AS n_dataset,
           count(DISTINCT publishingorgkey)::BIGINT AS n_publisher,
           coalesce(string_agg(DISTINCT datasetkey, ';' ORDER BY datasetkey), '') AS datasetkeys
    FROM p_screened
    GROUP BY ALL
    HAVING count(*) > 10
),
c_screened AS (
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
, c_candidates AS (
    SELECT kingdom, phylum, class, order_, family, v_kingdom, v_phylum, v_class, v_order, v_family, v_genus, kingdomkey, phylumkey, orderkey, classkey, familykey, scientificname AS interpreted_scientificname, v_scientificname, publisher_rank, taxonrank,
           count(*)::BIGINT AS occ_count,
           count(DISTINCT datasetkey)::BIGINT AS n_dataset,
           count(DISTINCT publishingorgkey)::BIGINT AS n_publisher,
           coalesce(string_agg(DISTINCT datasetkey, ';' ORDER BY datasetkey), '') AS datasetkeys
    FROM c_screened
    GROUP BY ALL
    HAVING count(*) > 10
),
answers AS (SELECT DISTINCT scientificName FROM parsed_name WHERE type IN ('SCIENTIFIC', 'INFORMAL')),
pw AS (SELECT v_scientificname, sum(occ_count) AS occ, count(*) AS g FROM p_candidates c
       WHERE EXISTS (SELECT 1 FROM answers a WHERE a.scientificName = c.v_scientificname) GROUP BY v_scientificname),
cw AS (SELECT v_scientificname, sum(occ_count) AS occ, count(*) AS g FROM c_candidates c
       WHERE EXISTS (SELECT 1 FROM answers a WHERE a.scientificName = c.v_scientificname) GROUP BY v_scientificname)
SELECT coalesce(cw.v_scientificname, pw.v_scientificname) AS v_scientificname,
       CASE WHEN pw.v_scientificname IS NULL THEN 'added' WHEN cw.v_scientificname IS NULL THEN 'dropped' ELSE 'kept' END AS status,
       coalesce(pw.occ, 0)::BIGINT AS previous_occ_count, coalesce(cw.occ, 0)::BIGINT AS current_occ_count,
       coalesce(pw.g, 0)::BIGINT AS previous_groups, coalesce(cw.g, 0)::BIGINT AS current_groups
FROM pw FULL OUTER JOIN cw ON pw.v_scientificname = cw.v_scientificname
