-- Oracle in DuckDB SQL: answer rows per verdict type.
SELECT type, count(*)::BIGINT AS n FROM parsed_name GROUP BY type
