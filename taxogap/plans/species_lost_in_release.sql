WITH before AS (
  SELECT recordkey, any_value(scientificname) AS scientificname
  FROM occurrence_previous
  WHERE taxonrank = 'SPECIES' AND scientificname IS NOT NULL
    AND NOT coalesce(list_contains(issue, 'TAXON_MATCH_HIGHERRANK'), false)
  GROUP BY recordkey
),
now AS (
  SELECT recordkey, any_value(coalesce(list_contains(issue, 'TAXON_MATCH_HIGHERRANK'), false)) AS lost
  FROM occurrence GROUP BY recordkey
)
SELECT scientificname, count(*) AS records, count(*) FILTER (lost) AS lost,
       scientificname IN (SELECT scientificname FROM occurrence WHERE taxonrank = 'SPECIES' AND scientificname IS NOT NULL) AS still_used
FROM before JOIN now USING (recordkey)
GROUP BY scientificname
HAVING count(*) FILTER (lost) > 0
