SELECT origincityname, CAST(COUNT(depdelay) AS BIGINT) AS n_delays, AVG(depdelay) AS avg_delay
FROM flights WHERE depdelay IS NOT NULL
GROUP BY origincityname
