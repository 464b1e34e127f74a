-- Oracle in DuckDB SQL over views named after the tables.
WITH pairs AS (
    SELECT v_taxonrank, taxonrank, kingdom, count(*)::BIGINT AS count, count(DISTINCT v_scientificname)::BIGINT AS names
    FROM occurrence
    WHERE kingdom IN ('Animalia', 'Plantae', 'Fungi') AND list_contains(issue, 'TAXON_MATCH_HIGHERRANK')
    GROUP BY ALL
)
SELECT * FROM pairs
