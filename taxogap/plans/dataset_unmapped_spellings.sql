-- Oracle in DuckDB SQL over views named after the tables.
SELECT o.datasetkey, o.v_taxonrank, count(*)::BIGINT AS records, CASE WHEN v.Value IS NULL THEN 'absent' WHEN v.Concept IS NULL THEN 'empty' ELSE 'mapped' END AS status
FROM occurrence o LEFT JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
WHERE o.v_taxonrank IS NOT NULL AND (v.Value IS NULL OR v.Concept IS NULL)
GROUP BY o.datasetkey, o.v_taxonrank, v.Value, v.Concept
