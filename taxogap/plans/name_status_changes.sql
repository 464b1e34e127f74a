-- Oracle in DuckDB SQL over views named after the tables.
WITH o AS (
    SELECT v_scientificname, count(*) AS c, count(*) FILTER (WHERE list_contains(issue, 'TAXON_MATCH_HIGHERRANK')) AS f
    FROM occurrence_previous GROUP BY v_scientificname
), n AS (
    SELECT v_scientificname, count(*) AS c, count(*) FILTER (WHERE list_contains(issue, 'TAXON_MATCH_HIGHERRANK')) AS f
    FROM occurrence GROUP BY v_scientificname
)
SELECT coalesce(o.v_scientificname, n.v_scientificname) AS v_scientificname,
       coalesce(o.c, 0)::BIGINT AS old_count, coalesce(o.f, 0)::BIGINT AS old_flagged,
       coalesce(n.c, 0)::BIGINT AS new_count, coalesce(n.f, 0)::BIGINT AS new_flagged
FROM o FULL OUTER JOIN n ON o.v_scientificname IS NOT DISTINCT FROM n.v_scientificname
