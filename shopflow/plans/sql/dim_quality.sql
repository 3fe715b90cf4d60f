-- Distinct (quality, quality_label) pairs of top-level options.
SELECT md5(coalesce(quality, '') || '-' || coalesce(quality_label, '')) AS quality_key, quality, quality_label
FROM (SELECT DISTINCT e.quality AS quality, e.quality_label AS quality_label FROM (SELECT unnest(option) AS e FROM summary))
