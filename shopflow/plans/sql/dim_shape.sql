-- Distinct shapediamond of top-level options.
SELECT md5(coalesce(v, '')) AS shape_key, v AS shape
FROM (SELECT DISTINCT e.shapediamond AS v FROM (SELECT unnest(option) AS e FROM summary))
