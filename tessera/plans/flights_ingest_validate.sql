SELECT DISTINCT flight_id, fl_date, month, carrier, flight_num, origincityname, destcityname,
       depdelay, arrdelay, cancelled, distance
FROM flights
WHERE cancelled IN (0, 1) AND month BETWEEN 1 AND 12
