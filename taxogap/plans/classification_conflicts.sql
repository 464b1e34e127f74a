WITH steps AS (
  SELECT 'GENUS' AS rank, lower(trim(v_genus, ' ')) AS taxon, lower(trim(v_family, ' ')) AS parent, publishingorgkey FROM occurrence
  UNION ALL
  SELECT 'FAMILY' AS rank, lower(trim(v_family, ' ')) AS taxon, lower(trim(v_order, ' ')) AS parent, publishingorgkey FROM occurrence
  UNION ALL
  SELECT 'ORDER' AS rank, lower(trim(v_order, ' ')) AS taxon, lower(trim(v_class, ' ')) AS parent, publishingorgkey FROM occurrence
  UNION ALL
  SELECT 'CLASS' AS rank, lower(trim(v_class, ' ')) AS taxon, lower(trim(v_phylum, ' ')) AS parent, publishingorgkey FROM occurrence
  UNION ALL
  SELECT 'PHYLUM' AS rank, lower(trim(v_phylum, ' ')) AS taxon, lower(trim(v_kingdom, ' ')) AS parent, publishingorgkey FROM occurrence
)
SELECT rank, taxon, parent, count(*)::BIGINT AS records, count(DISTINCT publishingorgkey)::BIGINT AS publishers
FROM steps
WHERE taxon <> '' AND parent <> ''
GROUP BY rank, taxon, parent
QUALIFY count(*) OVER (PARTITION BY rank, taxon) > 1
