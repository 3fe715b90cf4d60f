-- Every top-level option element of every event, with its 1-based position.
SELECT time_stamp, ip, collection, product_id, currency,
       CAST(pos AS BIGINT) AS pos,
       o.option_label, o.value_label, o.alloy, o.diamond, o.pearlcolor, o.stone,
       o.shapediamond, o.quality, o.quality_label, o."Kollektion" AS "Kollektion"
FROM (
    SELECT time_stamp, ip, collection, product_id, currency,
           unnest(option) AS o, generate_subscripts(option, 1) AS pos
    FROM summary
)
