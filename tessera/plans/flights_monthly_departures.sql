SELECT origincityname, month, CAST(COUNT(*) AS BIGINT) AS n_flights
FROM flights WHERE cancelled = 0
GROUP BY origincityname, month
ORDER BY origincityname, month NULLS FIRST
