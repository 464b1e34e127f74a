-- Oracle in DuckDB SQL over views named after the tables.
WITH pairs AS (
    SELECT v_taxonrank, taxonrank, kingdom, count(*)::BIGINT AS count, count(DISTINCT v_scientificname)::BIGINT AS names
    FROM occurrence
    WHERE kingdom IN ('Animalia', 'Plantae', 'Fungi') AND list_contains(issue, 'TAXON_MATCH_HIGHERRANK')
    GROUP BY ALL
), matrix AS (
    SELECT p.kingdom, p.v_taxonrank AS verbatim, p.taxonrank AS interpreted, v.Concept AS mapped, p.count, p.names,
           (CASE p.taxonrank WHEN 'SPECIES' THEN 1 WHEN 'GENUS' THEN 2 WHEN 'FAMILY' THEN 3 WHEN 'ORDER' THEN 4 WHEN 'CLASS' THEN 5 WHEN 'PHYLUM' THEN 6 WHEN 'KINGDOM' THEN 7 END)::INTEGER AS inter_level, (CASE v.Concept WHEN 'SPECIES' THEN 1 WHEN 'GENUS' THEN 2 WHEN 'FAMILY' THEN 3 WHEN 'ORDER' THEN 4 WHEN 'CLASS' THEN 5 WHEN 'PHYLUM' THEN 6 WHEN 'KINGDOM' THEN 7 END)::INTEGER AS inter_map,
           ((CASE p.taxonrank WHEN 'SPECIES' THEN 1 WHEN 'GENUS' THEN 2 WHEN 'FAMILY' THEN 3 WHEN 'ORDER' THEN 4 WHEN 'CLASS' THEN 5 WHEN 'PHYLUM' THEN 6 WHEN 'KINGDOM' THEN 7 END) - (CASE v.Concept WHEN 'SPECIES' THEN 1 WHEN 'GENUS' THEN 2 WHEN 'FAMILY' THEN 3 WHEN 'ORDER' THEN 4 WHEN 'CLASS' THEN 5 WHEN 'PHYLUM' THEN 6 WHEN 'KINGDOM' THEN 7 END))::INTEGER AS difference
    FROM pairs p JOIN rank_vocabulary v ON p.v_taxonrank = v.Value
    WHERE v.Concept IN ('SPECIES', 'GENUS', 'FAMILY', 'ORDER', 'CLASS', 'PHYLUM', 'KINGDOM')
)
SELECT * FROM matrix WHERE difference > 2
