-- Oracle in DuckDB SQL over views named after the tables.
SELECT o.kingdom, ((CASE o.taxonrank WHEN 'SPECIES' THEN 1 WHEN 'GENUS' THEN 2 WHEN 'FAMILY' THEN 3 WHEN 'ORDER' THEN 4 WHEN 'CLASS' THEN 5 WHEN 'PHYLUM' THEN 6 WHEN 'KINGDOM' THEN 7 END) - (CASE v.Concept WHEN 'SPECIES' THEN 1 WHEN 'GENUS' THEN 2 WHEN 'FAMILY' THEN 3 WHEN 'ORDER' THEN 4 WHEN 'CLASS' THEN 5 WHEN 'PHYLUM' THEN 6 WHEN 'KINGDOM' THEN 7 END))::INTEGER AS difference,
       count(*)::BIGINT AS records, count(DISTINCT o.v_scientificname)::BIGINT AS names
FROM occurrence o JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
WHERE o.kingdom IN ('Animalia', 'Plantae', 'Fungi') AND list_contains(o.issue, 'TAXON_MATCH_HIGHERRANK')
GROUP BY ALL
