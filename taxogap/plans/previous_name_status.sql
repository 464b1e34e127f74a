-- Oracle in DuckDB SQL over views named after the tables.
SELECT is_hrank_old, taxonrank AS taxonrank_old, v_scientificname, count(*)::BIGINT AS count
FROM (
    SELECT *, CASE WHEN issue IS NULL THEN NULL
                   WHEN list_contains(issue, 'TAXON_MATCH_HIGHERRANK') THEN TRUE
                   WHEN len(list_filter(issue, lambda x: x IS NULL)) > 0 THEN NULL
                   ELSE FALSE END AS is_hrank_old
    FROM occurrence_previous
)
GROUP BY is_hrank_old, taxonrank, v_scientificname
