WITH marked AS (
  SELECT *, coalesce(list_contains(issue, 'TAXON_MATCH_HIGHERRANK'), false) AS hit FROM occurrence
)
SELECT 'KINGDOM' AS rank, kingdom, NULL::VARCHAR AS phylum, NULL::VARCHAR AS class, NULL::VARCHAR AS order_, NULL::VARCHAR AS family, count(*)::BIGINT AS records, count(*) FILTER (hit)::BIGINT AS flagged,
       count(*) FILTER (hit) / count(*) AS share, count(DISTINCT v_scientificname) FILTER (hit)::BIGINT AS flagged_names,
       count(*) FILTER (hit AND taxonrank = 'KINGDOM')::BIGINT AS stopped
FROM marked WHERE kingdom IS NOT NULL GROUP BY kingdom
UNION ALL
SELECT 'PHYLUM' AS rank, kingdom, phylum, NULL::VARCHAR AS class, NULL::VARCHAR AS order_, NULL::VARCHAR AS family, count(*)::BIGINT AS records, count(*) FILTER (hit)::BIGINT AS flagged,
       count(*) FILTER (hit) / count(*) AS share, count(DISTINCT v_scientificname) FILTER (hit)::BIGINT AS flagged_names,
       count(*) FILTER (hit AND taxonrank = 'PHYLUM')::BIGINT AS stopped
FROM marked WHERE phylum IS NOT NULL GROUP BY kingdom, phylum
UNION ALL
SELECT 'CLASS' AS rank, kingdom, phylum, class, NULL::VARCHAR AS order_, NULL::VARCHAR AS family, count(*)::BIGINT AS records, count(*) FILTER (hit)::BIGINT AS flagged,
       count(*) FILTER (hit) / count(*) AS share, count(DISTINCT v_scientificname) FILTER (hit)::BIGINT AS flagged_names,
       count(*) FILTER (hit AND taxonrank = 'CLASS')::BIGINT AS stopped
FROM marked WHERE class IS NOT NULL GROUP BY kingdom, phylum, class
UNION ALL
SELECT 'ORDER' AS rank, kingdom, phylum, class, order_, NULL::VARCHAR AS family, count(*)::BIGINT AS records, count(*) FILTER (hit)::BIGINT AS flagged,
       count(*) FILTER (hit) / count(*) AS share, count(DISTINCT v_scientificname) FILTER (hit)::BIGINT AS flagged_names,
       count(*) FILTER (hit AND taxonrank = 'ORDER')::BIGINT AS stopped
FROM marked WHERE order_ IS NOT NULL GROUP BY kingdom, phylum, class, order_
UNION ALL
SELECT 'FAMILY' AS rank, kingdom, phylum, class, order_, family, count(*)::BIGINT AS records, count(*) FILTER (hit)::BIGINT AS flagged,
       count(*) FILTER (hit) / count(*) AS share, count(DISTINCT v_scientificname) FILTER (hit)::BIGINT AS flagged_names,
       count(*) FILTER (hit AND taxonrank = 'FAMILY')::BIGINT AS stopped
FROM marked WHERE family IS NOT NULL GROUP BY kingdom, phylum, class, order_, family
