-- Oracle in DuckDB SQL over views named after the tables.
SELECT familykey, count(*)::BIGINT AS total_count FROM occurrence GROUP BY familykey
