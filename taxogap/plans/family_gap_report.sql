-- Oracle in DuckDB SQL over views named after the tables.
WITH flagged AS (
    SELECT o.*, v.Concept AS pub
    FROM occurrence o JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
    WHERE NOT (contains(o.v_scientificname, 'BOLD') OR contains(o.v_scientificname, 'gen.') OR contains(o.v_scientificname, 'sp.')
               OR contains(o.v_scientificname, 'SDJB') OR contains(o.v_scientificname, '\ssp') OR contains(o.v_scientificname, 'VOB'))
      AND o.kingdom IN ('Animalia', 'Plantae', 'Fungi') AND list_contains(o.issue, 'TAXON_MATCH_HIGHERRANK')
), totals AS (SELECT familykey, count(*) AS n_tot FROM occurrence GROUP BY familykey), chosen AS (
    SELECT classkey FROM occurrence WHERE classkey IS NOT NULL GROUP BY classkey ORDER BY count(*) DESC, classkey ASC LIMIT 1
),
gaps AS (
    SELECT familykey, order_, family, taxonrank, pub, count(*) AS n_occ, count(DISTINCT v_scientificname) AS names,
           count(DISTINCT datasetkey) AS n_ds
    FROM flagged
    WHERE ((CASE taxonrank WHEN 'SPECIES' THEN 1 WHEN 'GENUS' THEN 2 WHEN 'FAMILY' THEN 3 WHEN 'ORDER' THEN 4 WHEN 'CLASS' THEN 5 WHEN 'PHYLUM' THEN 6 WHEN 'KINGDOM' THEN 7 END) - (CASE pub WHEN 'SPECIES' THEN 1 WHEN 'GENUS' THEN 2 WHEN 'FAMILY' THEN 3 WHEN 'ORDER' THEN 4 WHEN 'CLASS' THEN 5 WHEN 'PHYLUM' THEN 6 WHEN 'KINGDOM' THEN 7 END)) > 1 AND classkey = (SELECT classkey FROM chosen)
    GROUP BY ALL
)
SELECT g.familykey, g.order_ AS "order", g.family, g.taxonrank AS backbone_rank, g.pub AS pub_rank,
       g.names::BIGINT AS names, g.n_occ::BIGINT AS n_occ, t.n_tot::BIGINT AS n_tot,
       round(g.n_occ::DOUBLE / t.n_tot * 100, 0)::DOUBLE AS per, g.n_ds::BIGINT AS n_ds
FROM gaps g JOIN totals t ON g.familykey = t.familykey
