-- Oracle in DuckDB SQL: higher-rank share per kingdom and UTC event year.
SELECT kingdom, year(timezone('UTC', eventdate))::INTEGER AS event_year, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE list_contains(issue, 'TAXON_MATCH_HIGHERRANK'))::BIGINT AS flagged,
       (count(*) FILTER (WHERE list_contains(issue, 'TAXON_MATCH_HIGHERRANK')) / count(*))::DOUBLE AS share
FROM occurrence
GROUP BY ALL
