SELECT DISTINCT destcityname FROM flights WHERE origincityname = 'Seattle, WA'
