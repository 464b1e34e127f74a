-- Oracle in DuckDB SQL over views named after the tables.
WITH
r AS (
    SELECT o.*, v.Concept AS mapped
    FROM occurrence o JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
    WHERE NOT contains(o.basisofrecord, 'FOSSIL_SPECIMEN') AND NOT contains(o.basisofrecord, 'MATERIAL_SAMPLE')
      AND regexp_matches(o.v_scientificname, '^[A-Za-z0-9_]{4,} [A-Za-z0-9_]{4,}(?:$|[^\p{L}\p{Nd}\p{Mn}_])')
      AND NOT (contains(o.v_scientificname, 'BOLD') OR contains(o.v_scientificname, 'gen.') OR contains(o.v_scientificname, 'sp.')
               OR contains(o.v_scientificname, 'SDJB') OR contains(o.v_scientificname, '\ssp') OR contains(o.v_scientificname, 'VOB')
               OR contains(o.v_scientificname, 'indet') OR contains(o.v_scientificname, 'uncultured ')
               OR contains(o.v_scientificname, 'environmental sample'))
      AND o.kingdom IN ('Animalia', 'Plantae', 'Fungi')
      AND v.Concept = 'SPECIES'
)
SELECT kingdom, phylum, class, order_, family, kingdomkey, phylumkey, orderkey, classkey, familykey, v_scientificname, mapped, taxonrank, count(*)::BIGINT AS count, count(DISTINCT datasetkey)::BIGINT AS datasets, is_hrank_new
FROM (
    SELECT *, CASE WHEN issue IS NULL THEN NULL
                   WHEN list_contains(issue, 'TAXON_MATCH_HIGHERRANK') THEN TRUE
                   WHEN len(list_filter(issue, lambda x: x IS NULL)) > 0 THEN NULL
                   ELSE FALSE END AS is_hrank_new
    FROM r
)
GROUP BY ALL
