-- Oracle in DuckDB SQL: the release copy equals the occurrence table (timestamps as UTC wall time).
SELECT recordkey, datasetkey, publishingorgkey, basisofrecord, kingdom, phylum, class, order_, family,
       kingdomkey, phylumkey, classkey, orderkey, familykey, scientificname, taxonrank,
       v_kingdom, v_phylum, v_class, v_order, v_family, v_genus, v_scientificname, v_taxonrank, issue, countrycode,
       timezone('UTC', eventdate) AS eventdate, timezone('UTC', lastinterpreted) AS lastinterpreted
FROM occurrence
