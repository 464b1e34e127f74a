WITH before AS (
  SELECT DISTINCT ON (recordkey) *, coalesce(list_contains(issue, 'TAXON_MATCH_HIGHERRANK'), false) AS hit FROM occurrence_previous
),
now AS (
  SELECT DISTINCT ON (recordkey) *, coalesce(list_contains(issue, 'TAXON_MATCH_HIGHERRANK'), false) AS hit FROM occurrence
)
SELECT recordkey, coalesce(n.datasetkey, b.datasetkey) AS datasetkey,
       CASE WHEN b.hit IS NULL THEN 'NEW' WHEN n.hit IS NULL THEN 'WITHDRAWN'
            WHEN b.hit AND NOT n.hit THEN 'IMPROVED' WHEN n.hit AND NOT b.hit THEN 'WORSENED'
            WHEN b.scientificname IS DISTINCT FROM n.scientificname OR b.taxonrank IS DISTINCT FROM n.taxonrank THEN 'MOVED'
            ELSE 'SAME' END AS change,
       CASE WHEN b.hit IS NOT NULL AND n.hit IS NOT NULL THEN b.v_scientificname IS DISTINCT FROM n.v_scientificname END AS name_edited,
       b.scientificname AS previous_scientificname, b.taxonrank AS previous_taxonrank, n.scientificname, n.taxonrank
FROM before b FULL JOIN now n USING (recordkey)
