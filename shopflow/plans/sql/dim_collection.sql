-- Distinct Kollektion of top-level options.
SELECT md5(coalesce(v, '')) AS collection_key, v AS collection_value
FROM (SELECT DISTINCT e."Kollektion" AS v FROM (SELECT unnest(option) AS e FROM summary))
