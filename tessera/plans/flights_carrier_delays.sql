SELECT carrier, month,
       CAST(COUNT(*) AS BIGINT) AS n_flights,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS n_cancelled,
       CAST(COUNT(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / COUNT(*) AS cancel_rate,
       AVG(depdelay) AS avg_depdelay,
       AVG(arrdelay) AS avg_arrdelay
FROM flights
GROUP BY carrier, month
