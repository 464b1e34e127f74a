-- Oracle in DuckDB SQL over views named after the tables.
WITH base AS (
    SELECT o.*, v.Value AS vocab_value, v.Concept AS publisher_rank FROM occurrence o LEFT JOIN rank_vocabulary v ON o.v_taxonrank = v.Value
), s1 AS (SELECT * FROM base WHERE list_contains(issue, 'TAXON_MATCH_HIGHERRANK')),
s2 AS (SELECT * FROM s1 WHERE regexp_matches(v_scientificname, '^[A-Za-z0-9_]{4,} [A-Za-z0-9_]{4,}(?:$|[^\p{L}\p{Nd}\p{Mn}_])')),
s3 AS (SELECT * FROM s2 WHERE kingdom IN ('Animalia', 'Plantae', 'Fungi')),
s4 AS (SELECT * FROM s3 WHERE basisofrecord NOT IN ('FOSSIL_SPECIMEN', 'MATERIAL_SAMPLE')),
s5 AS (SELECT * FROM s4 WHERE NOT regexp_matches(v_scientificname, 'BOLD|gen[^\n\r\x{85}\x{2028}\x{2029}]|Mystery mystery|Sonus naturalis|sp[^\n\r\x{85}\x{2028}\x{2029}]|SDJB|[ \t\n\x0B\f\r]sp|VOB|indet|uncultured |environmental sample|INCERTAE|Unplaced|Unknown')),
s6 AS (SELECT * FROM s5 WHERE vocab_value IS NOT NULL),
s7 AS (SELECT * FROM s6 WHERE publisher_rank = 'SPECIES'),
s8 AS (SELECT * FROM s7 WHERE NOT contains(taxonrank, 'GENUS') AND NOT contains(taxonrank, 'SPECIES')),
s9 AS (
    SELECT count(*) AS n FROM s8
    GROUP BY kingdom, phylum, class, order_, family, v_kingdom, v_phylum, v_class, v_order, v_family, v_genus,
             kingdomkey, phylumkey, orderkey, classkey, familykey, scientificname, v_scientificname, publisher_rank, taxonrank
    HAVING count(*) > 10
)
SELECT * FROM (VALUES
    (1, 'all', (SELECT count(*) FROM base)::BIGINT),
    (2, 'flag', (SELECT count(*) FROM s1)::BIGINT),
    (3, 'binomial', (SELECT count(*) FROM s2)::BIGINT),
    (4, 'kingdom', (SELECT count(*) FROM s3)::BIGINT),
    (5, 'basis', (SELECT count(*) FROM s4)::BIGINT),
    (6, 'blacklist', (SELECT count(*) FROM s5)::BIGINT),
    (7, 'rank_known', (SELECT count(*) FROM s6)::BIGINT),
    (8, 'rank_species', (SELECT count(*) FROM s7)::BIGINT),
    (9, 'above_genus', (SELECT count(*) FROM s8)::BIGINT),
    (10, 'frequent', (SELECT coalesce(sum(n), 0) FROM s9)::BIGINT)
) AS f(position, stage, records)
