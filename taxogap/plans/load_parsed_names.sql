-- Oracle in DuckDB SQL: distinct parser answers.
SELECT DISTINCT * FROM parsed_name
