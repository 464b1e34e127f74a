WITH spelled AS (
  SELECT v_taxonrank, taxonrank, coalesce(list_contains(issue, 'TAXON_MATCH_HIGHERRANK'), false) AS flagged
  FROM occurrence
  WHERE v_taxonrank IS NOT NULL AND v_taxonrank NOT IN (SELECT Value FROM rank_vocabulary WHERE Value IS NOT NULL)
),
votes AS (
  SELECT v_taxonrank, taxonrank, count(*) AS n,
         row_number() OVER (PARTITION BY v_taxonrank ORDER BY count(*) DESC, taxonrank) AS place
  FROM spelled WHERE NOT flagged AND taxonrank IS NOT NULL
  GROUP BY v_taxonrank, taxonrank
)
SELECT s.v_taxonrank, any_value(v.taxonrank) AS concept, coalesce(any_value(v.n), 0)::BIGINT AS agreeing,
       count(*) FILTER (NOT flagged AND s.taxonrank IS NOT NULL)::BIGINT AS evidence,
       count(*) FILTER (flagged)::BIGINT AS unmatched, count(*)::BIGINT AS records
FROM spelled s LEFT JOIN votes v ON s.v_taxonrank = v.v_taxonrank AND v.place = 1
GROUP BY s.v_taxonrank
