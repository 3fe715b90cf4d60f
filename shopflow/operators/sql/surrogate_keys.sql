-- Every distinct visitor IP with the MD5 of its text, NULL hashed as ''.
SELECT ip, md5(coalesce(ip, '')) AS location_key FROM (SELECT DISTINCT ip FROM summary)
