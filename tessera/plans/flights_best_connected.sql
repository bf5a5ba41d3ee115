SELECT origincityname, CAST(COUNT(*) AS BIGINT) AS n_destinations
FROM (SELECT DISTINCT origincityname, destcityname FROM flights) p
GROUP BY origincityname
ORDER BY n_destinations DESC, origincityname
LIMIT 1
