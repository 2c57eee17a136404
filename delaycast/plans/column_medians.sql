SELECT 'Day_Of_Week' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Day_Of_Week AS DOUBLE)) THEN NULL ELSE CAST(Day_Of_Week AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Dep_Delay' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Dep_Delay AS DOUBLE)) THEN NULL ELSE CAST(Dep_Delay AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Dep_Delay_Tag' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Dep_Delay_Tag AS DOUBLE)) THEN NULL ELSE CAST(Dep_Delay_Tag AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Arr_Delay' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Arr_Delay AS DOUBLE)) THEN NULL ELSE CAST(Arr_Delay AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Flight_Duration' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Flight_Duration AS DOUBLE)) THEN NULL ELSE CAST(Flight_Duration AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Delay_Carrier' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Delay_Carrier AS DOUBLE)) THEN NULL ELSE CAST(Delay_Carrier AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Delay_Weather' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Delay_Weather AS DOUBLE)) THEN NULL ELSE CAST(Delay_Weather AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Delay_NAS' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Delay_NAS AS DOUBLE)) THEN NULL ELSE CAST(Delay_NAS AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Delay_Security' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Delay_Security AS DOUBLE)) THEN NULL ELSE CAST(Delay_Security AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Delay_LastAircraft' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Delay_LastAircraft AS DOUBLE)) THEN NULL ELSE CAST(Delay_LastAircraft AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'Aircraft_age' AS col, count(v) AS n, median(v) AS median FROM (SELECT CASE WHEN isnan(CAST(Aircraft_age AS DOUBLE)) THEN NULL ELSE CAST(Aircraft_age AS DOUBLE) + 0.0 END AS v FROM (SELECT DISTINCT * FROM flights))
