-- Oracle in DuckDB SQL over views named after the tables.
WITH flagged AS (
    SELECT o.*, v.Concept AS pub
    FROM occurrence o JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
    WHERE NOT (contains(o.v_scientificname, 'BOLD') OR contains(o.v_scientificname, 'gen.') OR contains(o.v_scientificname, 'sp.')
               OR contains(o.v_scientificname, 'SDJB') OR contains(o.v_scientificname, '\ssp') OR contains(o.v_scientificname, 'VOB'))
      AND o.kingdom IN ('Animalia', 'Plantae', 'Fungi') AND list_contains(o.issue, 'TAXON_MATCH_HIGHERRANK')
),
chosen AS (
    SELECT familykey FROM occurrence WHERE familykey IS NOT NULL AND taxonrank = 'FAMILY'
    GROUP BY familykey ORDER BY count(*) DESC, familykey ASC LIMIT 1
)
SELECT v_scientificname, pub AS mapped, taxonrank, count(*)::BIGINT AS n_occ, count(DISTINCT datasetkey)::BIGINT AS n_ds
FROM flagged
WHERE familykey = (SELECT familykey FROM chosen) AND taxonrank = 'FAMILY' AND pub = 'SPECIES'
GROUP BY ALL
