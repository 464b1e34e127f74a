WITH held AS (
  SELECT DISTINCT datasetkey, v_scientificname AS name
  FROM occurrence
  WHERE list_contains(issue, 'TAXON_MATCH_HIGHERRANK') AND v_scientificname IS NOT NULL
),
sizes AS (SELECT datasetkey, count(*) AS names FROM held GROUP BY datasetkey),
pairs AS (
  SELECT a.datasetkey AS datasetkey_a, b.datasetkey AS datasetkey_b, count(*) AS shared
  FROM held a JOIN held b ON a.name = b.name AND a.datasetkey < b.datasetkey
  GROUP BY ALL
)
SELECT datasetkey_a, datasetkey_b, a.names AS names_a, b.names AS names_b, shared,
       shared / (a.names + b.names - shared) AS similarity
FROM pairs JOIN sizes a ON a.datasetkey = datasetkey_a JOIN sizes b ON b.datasetkey = datasetkey_b
WHERE shared >= 3 AND 10 * shared >= 3 * (a.names + b.names - shared)
