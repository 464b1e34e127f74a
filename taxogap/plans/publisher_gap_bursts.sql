WITH daily AS (
  SELECT publishingorgkey, CAST(lastinterpreted AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
         count(*) FILTER (coalesce(list_contains(issue, 'TAXON_MATCH_HIGHERRANK'), false)) AS flagged
  FROM occurrence GROUP BY ALL
),
compared AS (
  SELECT d.*, sum(b.records)::BIGINT AS base_records, sum(b.flagged)::BIGINT AS base_flagged
  FROM daily d JOIN daily b ON b.publishingorgkey = d.publishingorgkey AND b.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
)
SELECT publishingorgkey, day, records, flagged, flagged / records AS share, base_records, base_flagged / base_records AS base_share
FROM compared
WHERE records >= 10 AND 5 * (flagged * base_records - base_flagged * records) >= records * base_records
