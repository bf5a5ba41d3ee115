SELECT origincityname,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE cancelled = 0) AS BIGINT) AS n_departures,
       CAST(COUNT(DISTINCT destcityname) + MAX(CASE WHEN destcityname IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS n_destinations,
       AVG(depdelay) AS avg_delay
FROM flights
GROUP BY origincityname
