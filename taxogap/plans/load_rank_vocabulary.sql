-- Oracle in DuckDB SQL: the vocabulary with empty concepts as null.
SELECT Value, CASE WHEN Concept = '' THEN NULL ELSE Concept END AS Concept FROM rank_vocabulary
