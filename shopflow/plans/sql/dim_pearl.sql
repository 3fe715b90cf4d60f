-- Pearl colours of top-level options labelled 'pearl' or unlabelled.
WITH tops AS (SELECT unnest(option) AS e FROM summary)
SELECT md5(coalesce(v, '')) AS pearl_key, v AS pearl_value_label
FROM (SELECT DISTINCT coalesce(e.value_label, e.pearlcolor) AS v FROM tops
      WHERE e IS NULL OR e.option_label = 'pearl' OR e.option_label IS NULL)
