-- Oracle in DuckDB SQL: answers typed INFORMAL, repeats kept.
SELECT scientificName FROM parsed_name WHERE type = 'INFORMAL'
