-- Oracle in DuckDB SQL over views named after the tables.
SELECT kingdom, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE list_contains(issue, 'TAXON_MATCH_HIGHERRANK'))::BIGINT AS flagged,
       count(DISTINCT v_scientificname) FILTER (WHERE list_contains(issue, 'TAXON_MATCH_HIGHERRANK'))::BIGINT AS flagged_names
FROM occurrence
GROUP BY kingdom
