SELECT origincityname || chr(9) || CAST(COUNT(*) AS VARCHAR) AS value
FROM (SELECT DISTINCT origincityname, destcityname FROM flights) p
GROUP BY origincityname
ORDER BY COUNT(*) DESC, origincityname
LIMIT 1
