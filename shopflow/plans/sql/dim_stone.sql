-- Stones of top-level options that are unlabelled or labelled stone*.
WITH tops AS (SELECT unnest(option) AS e FROM summary)
SELECT md5(coalesce(v, '')) AS stone_key, v AS stone
FROM (SELECT DISTINCT coalesce(e.value_label, e.stone) AS v FROM tops
      WHERE e IS NULL OR e.option_label IS NULL OR starts_with(e.option_label, 'stone'))
