WITH k AS (SELECT DISTINCT flight_id, Airline, DepTime_label, Arr_Airport FROM flights WHERE Dep_Airport = 'ATL'),
long AS (
    SELECT flight_id, 'Airline' AS col, Airline AS value FROM k
    UNION ALL SELECT flight_id, 'DepTime_label', DepTime_label FROM k
    UNION ALL SELECT flight_id, 'Arr_Airport', Arr_Airport FROM k
),
l AS (SELECT DISTINCT col, value AS level FROM long WHERE value IS NOT NULL)
SELECT long.flight_id, long.col, l.level, coalesce(long.value = l.level, false) AS flag
FROM long JOIN l ON long.col = l.col
