-- IPs with more than one distinct normalised location row.
SELECT ip, count(*) AS n_rows FROM (
    SELECT DISTINCT ip,
           CASE WHEN country_short = '-' THEN 'Unknown' ELSE country_short END,
           CASE WHEN country_long = '-' THEN 'Unknown' ELSE country_long END,
           CASE WHEN region = '-' THEN 'Unknown' ELSE region END,
           CASE WHEN city = '-' THEN 'Unknown' ELSE city END,
           CASE WHEN zipcode = '-' THEN 'Unknown' ELSE zipcode END
    FROM location WHERE ip IS NOT NULL
) GROUP BY ip HAVING count(*) > 1
