-- Oracle in DuckDB SQL over views named after the tables.
SELECT o.v_taxonrank, count(*)::BIGINT AS records, CASE WHEN v.Value IS NULL THEN 'absent' WHEN v.Concept IS NULL THEN 'empty' ELSE 'mapped' END AS status, any_value(v.Concept) AS concept
FROM occurrence o LEFT JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
GROUP BY o.v_taxonrank, v.Value, v.Concept
