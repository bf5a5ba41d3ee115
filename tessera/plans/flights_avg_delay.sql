SELECT origincityname, AVG(depdelay) AS avg_delay
FROM flights WHERE depdelay IS NOT NULL
GROUP BY origincityname
