WITH k AS (SELECT DISTINCT flight_id, Airline, DepTime_label, Arr_Airport FROM flights WHERE Dep_Airport = 'ATL'),
l AS (
    SELECT DISTINCT 'Airline' AS col, Airline AS level FROM k WHERE Airline IS NOT NULL
    UNION SELECT DISTINCT 'DepTime_label', DepTime_label FROM k WHERE DepTime_label IS NOT NULL
    UNION SELECT DISTINCT 'Arr_Airport', Arr_Airport FROM k WHERE Arr_Airport IS NOT NULL
)
SELECT col, level, col || '_' || level AS indicator,
       CAST(row_number() OVER (PARTITION BY col ORDER BY level) AS INTEGER) AS ordinal
FROM l
