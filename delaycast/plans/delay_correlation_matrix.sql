WITH d AS (SELECT CASE WHEN isnan(CAST(Dep_Delay AS DOUBLE)) THEN NULL ELSE CAST(Dep_Delay AS DOUBLE) + 0.0 END AS Dep_Delay, CASE WHEN isnan(CAST(Arr_Delay AS DOUBLE)) THEN NULL ELSE CAST(Arr_Delay AS DOUBLE) + 0.0 END AS Arr_Delay, CASE WHEN isnan(CAST(Flight_Duration AS DOUBLE)) THEN NULL ELSE CAST(Flight_Duration AS DOUBLE) + 0.0 END AS Flight_Duration, CASE WHEN isnan(CAST(Delay_Carrier AS DOUBLE)) THEN NULL ELSE CAST(Delay_Carrier AS DOUBLE) + 0.0 END AS Delay_Carrier, CASE WHEN isnan(CAST(Delay_Weather AS DOUBLE)) THEN NULL ELSE CAST(Delay_Weather AS DOUBLE) + 0.0 END AS Delay_Weather, CASE WHEN isnan(CAST(Delay_NAS AS DOUBLE)) THEN NULL ELSE CAST(Delay_NAS AS DOUBLE) + 0.0 END AS Delay_NAS, CASE WHEN isnan(CAST(Delay_Security AS DOUBLE)) THEN NULL ELSE CAST(Delay_Security AS DOUBLE) + 0.0 END AS Delay_Security, CASE WHEN isnan(CAST(Delay_LastAircraft AS DOUBLE)) THEN NULL ELSE CAST(Delay_LastAircraft AS DOUBLE) + 0.0 END AS Delay_LastAircraft, CASE WHEN isnan(CAST(Aircraft_age AS DOUBLE)) THEN NULL ELSE CAST(Aircraft_age AS DOUBLE) + 0.0 END AS Aircraft_age, CASE WHEN isnan(CAST(Day_Of_Week AS DOUBLE)) THEN NULL ELSE CAST(Day_Of_Week AS DOUBLE) + 0.0 END AS Day_Of_Week FROM (SELECT DISTINCT * FROM flights))
SELECT 'Dep_Delay' AS col_a, 'Dep_Delay' AS col_b, regr_count(Dep_Delay, Dep_Delay) AS n, CASE WHEN regr_count(Dep_Delay, Dep_Delay) >= 2 AND regr_sxx(Dep_Delay, Dep_Delay) > 0 AND regr_syy(Dep_Delay, Dep_Delay) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Arr_Delay' AS col_b, regr_count(Dep_Delay, Arr_Delay) AS n, CASE WHEN regr_count(Dep_Delay, Arr_Delay) >= 2 AND regr_sxx(Dep_Delay, Arr_Delay) > 0 AND regr_syy(Dep_Delay, Arr_Delay) > 0 THEN regr_sxy(Dep_Delay, Arr_Delay) / sqrt(regr_sxx(Dep_Delay, Arr_Delay) * regr_syy(Dep_Delay, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Flight_Duration' AS col_b, regr_count(Dep_Delay, Flight_Duration) AS n, CASE WHEN regr_count(Dep_Delay, Flight_Duration) >= 2 AND regr_sxx(Dep_Delay, Flight_Duration) > 0 AND regr_syy(Dep_Delay, Flight_Duration) > 0 THEN regr_sxy(Dep_Delay, Flight_Duration) / sqrt(regr_sxx(Dep_Delay, Flight_Duration) * regr_syy(Dep_Delay, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Dep_Delay, Delay_Carrier) AS n, CASE WHEN regr_count(Dep_Delay, Delay_Carrier) >= 2 AND regr_sxx(Dep_Delay, Delay_Carrier) > 0 AND regr_syy(Dep_Delay, Delay_Carrier) > 0 THEN regr_sxy(Dep_Delay, Delay_Carrier) / sqrt(regr_sxx(Dep_Delay, Delay_Carrier) * regr_syy(Dep_Delay, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Delay_Weather' AS col_b, regr_count(Dep_Delay, Delay_Weather) AS n, CASE WHEN regr_count(Dep_Delay, Delay_Weather) >= 2 AND regr_sxx(Dep_Delay, Delay_Weather) > 0 AND regr_syy(Dep_Delay, Delay_Weather) > 0 THEN regr_sxy(Dep_Delay, Delay_Weather) / sqrt(regr_sxx(Dep_Delay, Delay_Weather) * regr_syy(Dep_Delay, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Delay_NAS' AS col_b, regr_count(Dep_Delay, Delay_NAS) AS n, CASE WHEN regr_count(Dep_Delay, Delay_NAS) >= 2 AND regr_sxx(Dep_Delay, Delay_NAS) > 0 AND regr_syy(Dep_Delay, Delay_NAS) > 0 THEN regr_sxy(Dep_Delay, Delay_NAS) / sqrt(regr_sxx(Dep_Delay, Delay_NAS) * regr_syy(Dep_Delay, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Delay_Security' AS col_b, regr_count(Dep_Delay, Delay_Security) AS n, CASE WHEN regr_count(Dep_Delay, Delay_Security) >= 2 AND regr_sxx(Dep_Delay, Delay_Security) > 0 AND regr_syy(Dep_Delay, Delay_Security) > 0 THEN regr_sxy(Dep_Delay, Delay_Security) / sqrt(regr_sxx(Dep_Delay, Delay_Security) * regr_syy(Dep_Delay, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Dep_Delay, Delay_LastAircraft) AS n, CASE WHEN regr_count(Dep_Delay, Delay_LastAircraft) >= 2 AND regr_sxx(Dep_Delay, Delay_LastAircraft) > 0 AND regr_syy(Dep_Delay, Delay_LastAircraft) > 0 THEN regr_sxy(Dep_Delay, Delay_LastAircraft) / sqrt(regr_sxx(Dep_Delay, Delay_LastAircraft) * regr_syy(Dep_Delay, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Aircraft_age' AS col_b, regr_count(Dep_Delay, Aircraft_age) AS n, CASE WHEN regr_count(Dep_Delay, Aircraft_age) >= 2 AND regr_sxx(Dep_Delay, Aircraft_age) > 0 AND regr_syy(Dep_Delay, Aircraft_age) > 0 THEN regr_sxy(Dep_Delay, Aircraft_age) / sqrt(regr_sxx(Dep_Delay, Aircraft_age) * regr_syy(Dep_Delay, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Dep_Delay' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Dep_Delay, Day_Of_Week) AS n, CASE WHEN regr_count(Dep_Delay, Day_Of_Week) >= 2 AND regr_sxx(Dep_Delay, Day_Of_Week) > 0 AND regr_syy(Dep_Delay, Day_Of_Week) > 0 THEN regr_sxy(Dep_Delay, Day_Of_Week) / sqrt(regr_sxx(Dep_Delay, Day_Of_Week) * regr_syy(Dep_Delay, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Dep_Delay' AS col_b, regr_count(Arr_Delay, Dep_Delay) AS n, CASE WHEN regr_count(Arr_Delay, Dep_Delay) >= 2 AND regr_sxx(Arr_Delay, Dep_Delay) > 0 AND regr_syy(Arr_Delay, Dep_Delay) > 0 THEN regr_sxy(Arr_Delay, Dep_Delay) / sqrt(regr_sxx(Arr_Delay, Dep_Delay) * regr_syy(Arr_Delay, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Arr_Delay' AS col_b, regr_count(Arr_Delay, Arr_Delay) AS n, CASE WHEN regr_count(Arr_Delay, Arr_Delay) >= 2 AND regr_sxx(Arr_Delay, Arr_Delay) > 0 AND regr_syy(Arr_Delay, Arr_Delay) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Flight_Duration' AS col_b, regr_count(Arr_Delay, Flight_Duration) AS n, CASE WHEN regr_count(Arr_Delay, Flight_Duration) >= 2 AND regr_sxx(Arr_Delay, Flight_Duration) > 0 AND regr_syy(Arr_Delay, Flight_Duration) > 0 THEN regr_sxy(Arr_Delay, Flight_Duration) / sqrt(regr_sxx(Arr_Delay, Flight_Duration) * regr_syy(Arr_Delay, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Arr_Delay, Delay_Carrier) AS n, CASE WHEN regr_count(Arr_Delay, Delay_Carrier) >= 2 AND regr_sxx(Arr_Delay, Delay_Carrier) > 0 AND regr_syy(Arr_Delay, Delay_Carrier) > 0 THEN regr_sxy(Arr_Delay, Delay_Carrier) / sqrt(regr_sxx(Arr_Delay, Delay_Carrier) * regr_syy(Arr_Delay, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Delay_Weather' AS col_b, regr_count(Arr_Delay, Delay_Weather) AS n, CASE WHEN regr_count(Arr_Delay, Delay_Weather) >= 2 AND regr_sxx(Arr_Delay, Delay_Weather) > 0 AND regr_syy(Arr_Delay, Delay_Weather) > 0 THEN regr_sxy(Arr_Delay, Delay_Weather) / sqrt(regr_sxx(Arr_Delay, Delay_Weather) * regr_syy(Arr_Delay, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Delay_NAS' AS col_b, regr_count(Arr_Delay, Delay_NAS) AS n, CASE WHEN regr_count(Arr_Delay, Delay_NAS) >= 2 AND regr_sxx(Arr_Delay, Delay_NAS) > 0 AND regr_syy(Arr_Delay, Delay_NAS) > 0 THEN regr_sxy(Arr_Delay, Delay_NAS) / sqrt(regr_sxx(Arr_Delay, Delay_NAS) * regr_syy(Arr_Delay, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Delay_Security' AS col_b, regr_count(Arr_Delay, Delay_Security) AS n, CASE WHEN regr_count(Arr_Delay, Delay_Security) >= 2 AND regr_sxx(Arr_Delay, Delay_Security) > 0 AND regr_syy(Arr_Delay, Delay_Security) > 0 THEN regr_sxy(Arr_Delay, Delay_Security) / sqrt(regr_sxx(Arr_Delay, Delay_Security) * regr_syy(Arr_Delay, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Arr_Delay, Delay_LastAircraft) AS n, CASE WHEN regr_count(Arr_Delay, Delay_LastAircraft) >= 2 AND regr_sxx(Arr_Delay, Delay_LastAircraft) > 0 AND regr_syy(Arr_Delay, Delay_LastAircraft) > 0 THEN regr_sxy(Arr_Delay, Delay_LastAircraft) / sqrt(regr_sxx(Arr_Delay, Delay_LastAircraft) * regr_syy(Arr_Delay, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Aircraft_age' AS col_b, regr_count(Arr_Delay, Aircraft_age) AS n, CASE WHEN regr_count(Arr_Delay, Aircraft_age) >= 2 AND regr_sxx(Arr_Delay, Aircraft_age) > 0 AND regr_syy(Arr_Delay, Aircraft_age) > 0 THEN regr_sxy(Arr_Delay, Aircraft_age) / sqrt(regr_sxx(Arr_Delay, Aircraft_age) * regr_syy(Arr_Delay, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Arr_Delay' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Arr_Delay, Day_Of_Week) AS n, CASE WHEN regr_count(Arr_Delay, Day_Of_Week) >= 2 AND regr_sxx(Arr_Delay, Day_Of_Week) > 0 AND regr_syy(Arr_Delay, Day_Of_Week) > 0 THEN regr_sxy(Arr_Delay, Day_Of_Week) / sqrt(regr_sxx(Arr_Delay, Day_Of_Week) * regr_syy(Arr_Delay, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Dep_Delay' AS col_b, regr_count(Flight_Duration, Dep_Delay) AS n, CASE WHEN regr_count(Flight_Duration, Dep_Delay) >= 2 AND regr_sxx(Flight_Duration, Dep_Delay) > 0 AND regr_syy(Flight_Duration, Dep_Delay) > 0 THEN regr_sxy(Flight_Duration, Dep_Delay) / sqrt(regr_sxx(Flight_Duration, Dep_Delay) * regr_syy(Flight_Duration, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Arr_Delay' AS col_b, regr_count(Flight_Duration, Arr_Delay) AS n, CASE WHEN regr_count(Flight_Duration, Arr_Delay) >= 2 AND regr_sxx(Flight_Duration, Arr_Delay) > 0 AND regr_syy(Flight_Duration, Arr_Delay) > 0 THEN regr_sxy(Flight_Duration, Arr_Delay) / sqrt(regr_sxx(Flight_Duration, Arr_Delay) * regr_syy(Flight_Duration, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Flight_Duration' AS col_b, regr_count(Flight_Duration, Flight_Duration) AS n, CASE WHEN regr_count(Flight_Duration, Flight_Duration) >= 2 AND regr_sxx(Flight_Duration, Flight_Duration) > 0 AND regr_syy(Flight_Duration, Flight_Duration) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Flight_Duration, Delay_Carrier) AS n, CASE WHEN regr_count(Flight_Duration, Delay_Carrier) >= 2 AND regr_sxx(Flight_Duration, Delay_Carrier) > 0 AND regr_syy(Flight_Duration, Delay_Carrier) > 0 THEN regr_sxy(Flight_Duration, Delay_Carrier) / sqrt(regr_sxx(Flight_Duration, Delay_Carrier) * regr_syy(Flight_Duration, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Delay_Weather' AS col_b, regr_count(Flight_Duration, Delay_Weather) AS n, CASE WHEN regr_count(Flight_Duration, Delay_Weather) >= 2 AND regr_sxx(Flight_Duration, Delay_Weather) > 0 AND regr_syy(Flight_Duration, Delay_Weather) > 0 THEN regr_sxy(Flight_Duration, Delay_Weather) / sqrt(regr_sxx(Flight_Duration, Delay_Weather) * regr_syy(Flight_Duration, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Delay_NAS' AS col_b, regr_count(Flight_Duration, Delay_NAS) AS n, CASE WHEN regr_count(Flight_Duration, Delay_NAS) >= 2 AND regr_sxx(Flight_Duration, Delay_NAS) > 0 AND regr_syy(Flight_Duration, Delay_NAS) > 0 THEN regr_sxy(Flight_Duration, Delay_NAS) / sqrt(regr_sxx(Flight_Duration, Delay_NAS) * regr_syy(Flight_Duration, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Delay_Security' AS col_b, regr_count(Flight_Duration, Delay_Security) AS n, CASE WHEN regr_count(Flight_Duration, Delay_Security) >= 2 AND regr_sxx(Flight_Duration, Delay_Security) > 0 AND regr_syy(Flight_Duration, Delay_Security) > 0 THEN regr_sxy(Flight_Duration, Delay_Security) / sqrt(regr_sxx(Flight_Duration, Delay_Security) * regr_syy(Flight_Duration, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Flight_Duration, Delay_LastAircraft) AS n, CASE WHEN regr_count(Flight_Duration, Delay_LastAircraft) >= 2 AND regr_sxx(Flight_Duration, Delay_LastAircraft) > 0 AND regr_syy(Flight_Duration, Delay_LastAircraft) > 0 THEN regr_sxy(Flight_Duration, Delay_LastAircraft) / sqrt(regr_sxx(Flight_Duration, Delay_LastAircraft) * regr_syy(Flight_Duration, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Aircraft_age' AS col_b, regr_count(Flight_Duration, Aircraft_age) AS n, CASE WHEN regr_count(Flight_Duration, Aircraft_age) >= 2 AND regr_sxx(Flight_Duration, Aircraft_age) > 0 AND regr_syy(Flight_Duration, Aircraft_age) > 0 THEN regr_sxy(Flight_Duration, Aircraft_age) / sqrt(regr_sxx(Flight_Duration, Aircraft_age) * regr_syy(Flight_Duration, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Flight_Duration' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Flight_Duration, Day_Of_Week) AS n, CASE WHEN regr_count(Flight_Duration, Day_Of_Week) >= 2 AND regr_sxx(Flight_Duration, Day_Of_Week) > 0 AND regr_syy(Flight_Duration, Day_Of_Week) > 0 THEN regr_sxy(Flight_Duration, Day_Of_Week) / sqrt(regr_sxx(Flight_Duration, Day_Of_Week) * regr_syy(Flight_Duration, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Dep_Delay' AS col_b, regr_count(Delay_Carrier, Dep_Delay) AS n, CASE WHEN regr_count(Delay_Carrier, Dep_Delay) >= 2 AND regr_sxx(Delay_Carrier, Dep_Delay) > 0 AND regr_syy(Delay_Carrier, Dep_Delay) > 0 THEN regr_sxy(Delay_Carrier, Dep_Delay) / sqrt(regr_sxx(Delay_Carrier, Dep_Delay) * regr_syy(Delay_Carrier, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Arr_Delay' AS col_b, regr_count(Delay_Carrier, Arr_Delay) AS n, CASE WHEN regr_count(Delay_Carrier, Arr_Delay) >= 2 AND regr_sxx(Delay_Carrier, Arr_Delay) > 0 AND regr_syy(Delay_Carrier, Arr_Delay) > 0 THEN regr_sxy(Delay_Carrier, Arr_Delay) / sqrt(regr_sxx(Delay_Carrier, Arr_Delay) * regr_syy(Delay_Carrier, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Flight_Duration' AS col_b, regr_count(Delay_Carrier, Flight_Duration) AS n, CASE WHEN regr_count(Delay_Carrier, Flight_Duration) >= 2 AND regr_sxx(Delay_Carrier, Flight_Duration) > 0 AND regr_syy(Delay_Carrier, Flight_Duration) > 0 THEN regr_sxy(Delay_Carrier, Flight_Duration) / sqrt(regr_sxx(Delay_Carrier, Flight_Duration) * regr_syy(Delay_Carrier, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Delay_Carrier, Delay_Carrier) AS n, CASE WHEN regr_count(Delay_Carrier, Delay_Carrier) >= 2 AND regr_sxx(Delay_Carrier, Delay_Carrier) > 0 AND regr_syy(Delay_Carrier, Delay_Carrier) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Delay_Weather' AS col_b, regr_count(Delay_Carrier, Delay_Weather) AS n, CASE WHEN regr_count(Delay_Carrier, Delay_Weather) >= 2 AND regr_sxx(Delay_Carrier, Delay_Weather) > 0 AND regr_syy(Delay_Carrier, Delay_Weather) > 0 THEN regr_sxy(Delay_Carrier, Delay_Weather) / sqrt(regr_sxx(Delay_Carrier, Delay_Weather) * regr_syy(Delay_Carrier, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Delay_NAS' AS col_b, regr_count(Delay_Carrier, Delay_NAS) AS n, CASE WHEN regr_count(Delay_Carrier, Delay_NAS) >= 2 AND regr_sxx(Delay_Carrier, Delay_NAS) > 0 AND regr_syy(Delay_Carrier, Delay_NAS) > 0 THEN regr_sxy(Delay_Carrier, Delay_NAS) / sqrt(regr_sxx(Delay_Carrier, Delay_NAS) * regr_syy(Delay_Carrier, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Delay_Security' AS col_b, regr_count(Delay_Carrier, Delay_Security) AS n, CASE WHEN regr_count(Delay_Carrier, Delay_Security) >= 2 AND regr_sxx(Delay_Carrier, Delay_Security) > 0 AND regr_syy(Delay_Carrier, Delay_Security) > 0 THEN regr_sxy(Delay_Carrier, Delay_Security) / sqrt(regr_sxx(Delay_Carrier, Delay_Security) * regr_syy(Delay_Carrier, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Delay_Carrier, Delay_LastAircraft) AS n, CASE WHEN regr_count(Delay_Carrier, Delay_LastAircraft) >= 2 AND regr_sxx(Delay_Carrier, Delay_LastAircraft) > 0 AND regr_syy(Delay_Carrier, Delay_LastAircraft) > 0 THEN regr_sxy(Delay_Carrier, Delay_LastAircraft) / sqrt(regr_sxx(Delay_Carrier, Delay_LastAircraft) * regr_syy(Delay_Carrier, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Aircraft_age' AS col_b, regr_count(Delay_Carrier, Aircraft_age) AS n, CASE WHEN regr_count(Delay_Carrier, Aircraft_age) >= 2 AND regr_sxx(Delay_Carrier, Aircraft_age) > 0 AND regr_syy(Delay_Carrier, Aircraft_age) > 0 THEN regr_sxy(Delay_Carrier, Aircraft_age) / sqrt(regr_sxx(Delay_Carrier, Aircraft_age) * regr_syy(Delay_Carrier, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Carrier' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Delay_Carrier, Day_Of_Week) AS n, CASE WHEN regr_count(Delay_Carrier, Day_Of_Week) >= 2 AND regr_sxx(Delay_Carrier, Day_Of_Week) > 0 AND regr_syy(Delay_Carrier, Day_Of_Week) > 0 THEN regr_sxy(Delay_Carrier, Day_Of_Week) / sqrt(regr_sxx(Delay_Carrier, Day_Of_Week) * regr_syy(Delay_Carrier, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Dep_Delay' AS col_b, regr_count(Delay_Weather, Dep_Delay) AS n, CASE WHEN regr_count(Delay_Weather, Dep_Delay) >= 2 AND regr_sxx(Delay_Weather, Dep_Delay) > 0 AND regr_syy(Delay_Weather, Dep_Delay) > 0 THEN regr_sxy(Delay_Weather, Dep_Delay) / sqrt(regr_sxx(Delay_Weather, Dep_Delay) * regr_syy(Delay_Weather, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Arr_Delay' AS col_b, regr_count(Delay_Weather, Arr_Delay) AS n, CASE WHEN regr_count(Delay_Weather, Arr_Delay) >= 2 AND regr_sxx(Delay_Weather, Arr_Delay) > 0 AND regr_syy(Delay_Weather, Arr_Delay) > 0 THEN regr_sxy(Delay_Weather, Arr_Delay) / sqrt(regr_sxx(Delay_Weather, Arr_Delay) * regr_syy(Delay_Weather, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Flight_Duration' AS col_b, regr_count(Delay_Weather, Flight_Duration) AS n, CASE WHEN regr_count(Delay_Weather, Flight_Duration) >= 2 AND regr_sxx(Delay_Weather, Flight_Duration) > 0 AND regr_syy(Delay_Weather, Flight_Duration) > 0 THEN regr_sxy(Delay_Weather, Flight_Duration) / sqrt(regr_sxx(Delay_Weather, Flight_Duration) * regr_syy(Delay_Weather, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Delay_Weather, Delay_Carrier) AS n, CASE WHEN regr_count(Delay_Weather, Delay_Carrier) >= 2 AND regr_sxx(Delay_Weather, Delay_Carrier) > 0 AND regr_syy(Delay_Weather, Delay_Carrier) > 0 THEN regr_sxy(Delay_Weather, Delay_Carrier) / sqrt(regr_sxx(Delay_Weather, Delay_Carrier) * regr_syy(Delay_Weather, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Delay_Weather' AS col_b, regr_count(Delay_Weather, Delay_Weather) AS n, CASE WHEN regr_count(Delay_Weather, Delay_Weather) >= 2 AND regr_sxx(Delay_Weather, Delay_Weather) > 0 AND regr_syy(Delay_Weather, Delay_Weather) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Delay_NAS' AS col_b, regr_count(Delay_Weather, Delay_NAS) AS n, CASE WHEN regr_count(Delay_Weather, Delay_NAS) >= 2 AND regr_sxx(Delay_Weather, Delay_NAS) > 0 AND regr_syy(Delay_Weather, Delay_NAS) > 0 THEN regr_sxy(Delay_Weather, Delay_NAS) / sqrt(regr_sxx(Delay_Weather, Delay_NAS) * regr_syy(Delay_Weather, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Delay_Security' AS col_b, regr_count(Delay_Weather, Delay_Security) AS n, CASE WHEN regr_count(Delay_Weather, Delay_Security) >= 2 AND regr_sxx(Delay_Weather, Delay_Security) > 0 AND regr_syy(Delay_Weather, Delay_Security) > 0 THEN regr_sxy(Delay_Weather, Delay_Security) / sqrt(regr_sxx(Delay_Weather, Delay_Security) * regr_syy(Delay_Weather, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Delay_Weather, Delay_LastAircraft) AS n, CASE WHEN regr_count(Delay_Weather, Delay_LastAircraft) >= 2 AND regr_sxx(Delay_Weather, Delay_LastAircraft) > 0 AND regr_syy(Delay_Weather, Delay_LastAircraft) > 0 THEN regr_sxy(Delay_Weather, Delay_LastAircraft) / sqrt(regr_sxx(Delay_Weather, Delay_LastAircraft) * regr_syy(Delay_Weather, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Aircraft_age' AS col_b, regr_count(Delay_Weather, Aircraft_age) AS n, CASE WHEN regr_count(Delay_Weather, Aircraft_age) >= 2 AND regr_sxx(Delay_Weather, Aircraft_age) > 0 AND regr_syy(Delay_Weather, Aircraft_age) > 0 THEN regr_sxy(Delay_Weather, Aircraft_age) / sqrt(regr_sxx(Delay_Weather, Aircraft_age) * regr_syy(Delay_Weather, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Weather' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Delay_Weather, Day_Of_Week) AS n, CASE WHEN regr_count(Delay_Weather, Day_Of_Week) >= 2 AND regr_sxx(Delay_Weather, Day_Of_Week) > 0 AND regr_syy(Delay_Weather, Day_Of_Week) > 0 THEN regr_sxy(Delay_Weather, Day_Of_Week) / sqrt(regr_sxx(Delay_Weather, Day_Of_Week) * regr_syy(Delay_Weather, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Dep_Delay' AS col_b, regr_count(Delay_NAS, Dep_Delay) AS n, CASE WHEN regr_count(Delay_NAS, Dep_Delay) >= 2 AND regr_sxx(Delay_NAS, Dep_Delay) > 0 AND regr_syy(Delay_NAS, Dep_Delay) > 0 THEN regr_sxy(Delay_NAS, Dep_Delay) / sqrt(regr_sxx(Delay_NAS, Dep_Delay) * regr_syy(Delay_NAS, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Arr_Delay' AS col_b, regr_count(Delay_NAS, Arr_Delay) AS n, CASE WHEN regr_count(Delay_NAS, Arr_Delay) >= 2 AND regr_sxx(Delay_NAS, Arr_Delay) > 0 AND regr_syy(Delay_NAS, Arr_Delay) > 0 THEN regr_sxy(Delay_NAS, Arr_Delay) / sqrt(regr_sxx(Delay_NAS, Arr_Delay) * regr_syy(Delay_NAS, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Flight_Duration' AS col_b, regr_count(Delay_NAS, Flight_Duration) AS n, CASE WHEN regr_count(Delay_NAS, Flight_Duration) >= 2 AND regr_sxx(Delay_NAS, Flight_Duration) > 0 AND regr_syy(Delay_NAS, Flight_Duration) > 0 THEN regr_sxy(Delay_NAS, Flight_Duration) / sqrt(regr_sxx(Delay_NAS, Flight_Duration) * regr_syy(Delay_NAS, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Delay_NAS, Delay_Carrier) AS n, CASE WHEN regr_count(Delay_NAS, Delay_Carrier) >= 2 AND regr_sxx(Delay_NAS, Delay_Carrier) > 0 AND regr_syy(Delay_NAS, Delay_Carrier) > 0 THEN regr_sxy(Delay_NAS, Delay_Carrier) / sqrt(regr_sxx(Delay_NAS, Delay_Carrier) * regr_syy(Delay_NAS, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Delay_Weather' AS col_b, regr_count(Delay_NAS, Delay_Weather) AS n, CASE WHEN regr_count(Delay_NAS, Delay_Weather) >= 2 AND regr_sxx(Delay_NAS, Delay_Weather) > 0 AND regr_syy(Delay_NAS, Delay_Weather) > 0 THEN regr_sxy(Delay_NAS, Delay_Weather) / sqrt(regr_sxx(Delay_NAS, Delay_Weather) * regr_syy(Delay_NAS, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Delay_NAS' AS col_b, regr_count(Delay_NAS, Delay_NAS) AS n, CASE WHEN regr_count(Delay_NAS, Delay_NAS) >= 2 AND regr_sxx(Delay_NAS, Delay_NAS) > 0 AND regr_syy(Delay_NAS, Delay_NAS) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Delay_Security' AS col_b, regr_count(Delay_NAS, Delay_Security) AS n, CASE WHEN regr_count(Delay_NAS, Delay_Security) >= 2 AND regr_sxx(Delay_NAS, Delay_Security) > 0 AND regr_syy(Delay_NAS, Delay_Security) > 0 THEN regr_sxy(Delay_NAS, Delay_Security) / sqrt(regr_sxx(Delay_NAS, Delay_Security) * regr_syy(Delay_NAS, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Delay_NAS, Delay_LastAircraft) AS n, CASE WHEN regr_count(Delay_NAS, Delay_LastAircraft) >= 2 AND regr_sxx(Delay_NAS, Delay_LastAircraft) > 0 AND regr_syy(Delay_NAS, Delay_LastAircraft) > 0 THEN regr_sxy(Delay_NAS, Delay_LastAircraft) / sqrt(regr_sxx(Delay_NAS, Delay_LastAircraft) * regr_syy(Delay_NAS, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Aircraft_age' AS col_b, regr_count(Delay_NAS, Aircraft_age) AS n, CASE WHEN regr_count(Delay_NAS, Aircraft_age) >= 2 AND regr_sxx(Delay_NAS, Aircraft_age) > 0 AND regr_syy(Delay_NAS, Aircraft_age) > 0 THEN regr_sxy(Delay_NAS, Aircraft_age) / sqrt(regr_sxx(Delay_NAS, Aircraft_age) * regr_syy(Delay_NAS, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Delay_NAS' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Delay_NAS, Day_Of_Week) AS n, CASE WHEN regr_count(Delay_NAS, Day_Of_Week) >= 2 AND regr_sxx(Delay_NAS, Day_Of_Week) > 0 AND regr_syy(Delay_NAS, Day_Of_Week) > 0 THEN regr_sxy(Delay_NAS, Day_Of_Week) / sqrt(regr_sxx(Delay_NAS, Day_Of_Week) * regr_syy(Delay_NAS, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Dep_Delay' AS col_b, regr_count(Delay_Security, Dep_Delay) AS n, CASE WHEN regr_count(Delay_Security, Dep_Delay) >= 2 AND regr_sxx(Delay_Security, Dep_Delay) > 0 AND regr_syy(Delay_Security, Dep_Delay) > 0 THEN regr_sxy(Delay_Security, Dep_Delay) / sqrt(regr_sxx(Delay_Security, Dep_Delay) * regr_syy(Delay_Security, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Arr_Delay' AS col_b, regr_count(Delay_Security, Arr_Delay) AS n, CASE WHEN regr_count(Delay_Security, Arr_Delay) >= 2 AND regr_sxx(Delay_Security, Arr_Delay) > 0 AND regr_syy(Delay_Security, Arr_Delay) > 0 THEN regr_sxy(Delay_Security, Arr_Delay) / sqrt(regr_sxx(Delay_Security, Arr_Delay) * regr_syy(Delay_Security, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Flight_Duration' AS col_b, regr_count(Delay_Security, Flight_Duration) AS n, CASE WHEN regr_count(Delay_Security, Flight_Duration) >= 2 AND regr_sxx(Delay_Security, Flight_Duration) > 0 AND regr_syy(Delay_Security, Flight_Duration) > 0 THEN regr_sxy(Delay_Security, Flight_Duration) / sqrt(regr_sxx(Delay_Security, Flight_Duration) * regr_syy(Delay_Security, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Delay_Security, Delay_Carrier) AS n, CASE WHEN regr_count(Delay_Security, Delay_Carrier) >= 2 AND regr_sxx(Delay_Security, Delay_Carrier) > 0 AND regr_syy(Delay_Security, Delay_Carrier) > 0 THEN regr_sxy(Delay_Security, Delay_Carrier) / sqrt(regr_sxx(Delay_Security, Delay_Carrier) * regr_syy(Delay_Security, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Delay_Weather' AS col_b, regr_count(Delay_Security, Delay_Weather) AS n, CASE WHEN regr_count(Delay_Security, Delay_Weather) >= 2 AND regr_sxx(Delay_Security, Delay_Weather) > 0 AND regr_syy(Delay_Security, Delay_Weather) > 0 THEN regr_sxy(Delay_Security, Delay_Weather) / sqrt(regr_sxx(Delay_Security, Delay_Weather) * regr_syy(Delay_Security, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Delay_NAS' AS col_b, regr_count(Delay_Security, Delay_NAS) AS n, CASE WHEN regr_count(Delay_Security, Delay_NAS) >= 2 AND regr_sxx(Delay_Security, Delay_NAS) > 0 AND regr_syy(Delay_Security, Delay_NAS) > 0 THEN regr_sxy(Delay_Security, Delay_NAS) / sqrt(regr_sxx(Delay_Security, Delay_NAS) * regr_syy(Delay_Security, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Delay_Security' AS col_b, regr_count(Delay_Security, Delay_Security) AS n, CASE WHEN regr_count(Delay_Security, Delay_Security) >= 2 AND regr_sxx(Delay_Security, Delay_Security) > 0 AND regr_syy(Delay_Security, Delay_Security) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Delay_Security, Delay_LastAircraft) AS n, CASE WHEN regr_count(Delay_Security, Delay_LastAircraft) >= 2 AND regr_sxx(Delay_Security, Delay_LastAircraft) > 0 AND regr_syy(Delay_Security, Delay_LastAircraft) > 0 THEN regr_sxy(Delay_Security, Delay_LastAircraft) / sqrt(regr_sxx(Delay_Security, Delay_LastAircraft) * regr_syy(Delay_Security, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Aircraft_age' AS col_b, regr_count(Delay_Security, Aircraft_age) AS n, CASE WHEN regr_count(Delay_Security, Aircraft_age) >= 2 AND regr_sxx(Delay_Security, Aircraft_age) > 0 AND regr_syy(Delay_Security, Aircraft_age) > 0 THEN regr_sxy(Delay_Security, Aircraft_age) / sqrt(regr_sxx(Delay_Security, Aircraft_age) * regr_syy(Delay_Security, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Delay_Security' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Delay_Security, Day_Of_Week) AS n, CASE WHEN regr_count(Delay_Security, Day_Of_Week) >= 2 AND regr_sxx(Delay_Security, Day_Of_Week) > 0 AND regr_syy(Delay_Security, Day_Of_Week) > 0 THEN regr_sxy(Delay_Security, Day_Of_Week) / sqrt(regr_sxx(Delay_Security, Day_Of_Week) * regr_syy(Delay_Security, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Dep_Delay' AS col_b, regr_count(Delay_LastAircraft, Dep_Delay) AS n, CASE WHEN regr_count(Delay_LastAircraft, Dep_Delay) >= 2 AND regr_sxx(Delay_LastAircraft, Dep_Delay) > 0 AND regr_syy(Delay_LastAircraft, Dep_Delay) > 0 THEN regr_sxy(Delay_LastAircraft, Dep_Delay) / sqrt(regr_sxx(Delay_LastAircraft, Dep_Delay) * regr_syy(Delay_LastAircraft, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Arr_Delay' AS col_b, regr_count(Delay_LastAircraft, Arr_Delay) AS n, CASE WHEN regr_count(Delay_LastAircraft, Arr_Delay) >= 2 AND regr_sxx(Delay_LastAircraft, Arr_Delay) > 0 AND regr_syy(Delay_LastAircraft, Arr_Delay) > 0 THEN regr_sxy(Delay_LastAircraft, Arr_Delay) / sqrt(regr_sxx(Delay_LastAircraft, Arr_Delay) * regr_syy(Delay_LastAircraft, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Flight_Duration' AS col_b, regr_count(Delay_LastAircraft, Flight_Duration) AS n, CASE WHEN regr_count(Delay_LastAircraft, Flight_Duration) >= 2 AND regr_sxx(Delay_LastAircraft, Flight_Duration) > 0 AND regr_syy(Delay_LastAircraft, Flight_Duration) > 0 THEN regr_sxy(Delay_LastAircraft, Flight_Duration) / sqrt(regr_sxx(Delay_LastAircraft, Flight_Duration) * regr_syy(Delay_LastAircraft, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Delay_LastAircraft, Delay_Carrier) AS n, CASE WHEN regr_count(Delay_LastAircraft, Delay_Carrier) >= 2 AND regr_sxx(Delay_LastAircraft, Delay_Carrier) > 0 AND regr_syy(Delay_LastAircraft, Delay_Carrier) > 0 THEN regr_sxy(Delay_LastAircraft, Delay_Carrier) / sqrt(regr_sxx(Delay_LastAircraft, Delay_Carrier) * regr_syy(Delay_LastAircraft, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Delay_Weather' AS col_b, regr_count(Delay_LastAircraft, Delay_Weather) AS n, CASE WHEN regr_count(Delay_LastAircraft, Delay_Weather) >= 2 AND regr_sxx(Delay_LastAircraft, Delay_Weather) > 0 AND regr_syy(Delay_LastAircraft, Delay_Weather) > 0 THEN regr_sxy(Delay_LastAircraft, Delay_Weather) / sqrt(regr_sxx(Delay_LastAircraft, Delay_Weather) * regr_syy(Delay_LastAircraft, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Delay_NAS' AS col_b, regr_count(Delay_LastAircraft, Delay_NAS) AS n, CASE WHEN regr_count(Delay_LastAircraft, Delay_NAS) >= 2 AND regr_sxx(Delay_LastAircraft, Delay_NAS) > 0 AND regr_syy(Delay_LastAircraft, Delay_NAS) > 0 THEN regr_sxy(Delay_LastAircraft, Delay_NAS) / sqrt(regr_sxx(Delay_LastAircraft, Delay_NAS) * regr_syy(Delay_LastAircraft, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Delay_Security' AS col_b, regr_count(Delay_LastAircraft, Delay_Security) AS n, CASE WHEN regr_count(Delay_LastAircraft, Delay_Security) >= 2 AND regr_sxx(Delay_LastAircraft, Delay_Security) > 0 AND regr_syy(Delay_LastAircraft, Delay_Security) > 0 THEN regr_sxy(Delay_LastAircraft, Delay_Security) / sqrt(regr_sxx(Delay_LastAircraft, Delay_Security) * regr_syy(Delay_LastAircraft, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Delay_LastAircraft, Delay_LastAircraft) AS n, CASE WHEN regr_count(Delay_LastAircraft, Delay_LastAircraft) >= 2 AND regr_sxx(Delay_LastAircraft, Delay_LastAircraft) > 0 AND regr_syy(Delay_LastAircraft, Delay_LastAircraft) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Aircraft_age' AS col_b, regr_count(Delay_LastAircraft, Aircraft_age) AS n, CASE WHEN regr_count(Delay_LastAircraft, Aircraft_age) >= 2 AND regr_sxx(Delay_LastAircraft, Aircraft_age) > 0 AND regr_syy(Delay_LastAircraft, Aircraft_age) > 0 THEN regr_sxy(Delay_LastAircraft, Aircraft_age) / sqrt(regr_sxx(Delay_LastAircraft, Aircraft_age) * regr_syy(Delay_LastAircraft, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Delay_LastAircraft' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Delay_LastAircraft, Day_Of_Week) AS n, CASE WHEN regr_count(Delay_LastAircraft, Day_Of_Week) >= 2 AND regr_sxx(Delay_LastAircraft, Day_Of_Week) > 0 AND regr_syy(Delay_LastAircraft, Day_Of_Week) > 0 THEN regr_sxy(Delay_LastAircraft, Day_Of_Week) / sqrt(regr_sxx(Delay_LastAircraft, Day_Of_Week) * regr_syy(Delay_LastAircraft, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Dep_Delay' AS col_b, regr_count(Aircraft_age, Dep_Delay) AS n, CASE WHEN regr_count(Aircraft_age, Dep_Delay) >= 2 AND regr_sxx(Aircraft_age, Dep_Delay) > 0 AND regr_syy(Aircraft_age, Dep_Delay) > 0 THEN regr_sxy(Aircraft_age, Dep_Delay) / sqrt(regr_sxx(Aircraft_age, Dep_Delay) * regr_syy(Aircraft_age, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Arr_Delay' AS col_b, regr_count(Aircraft_age, Arr_Delay) AS n, CASE WHEN regr_count(Aircraft_age, Arr_Delay) >= 2 AND regr_sxx(Aircraft_age, Arr_Delay) > 0 AND regr_syy(Aircraft_age, Arr_Delay) > 0 THEN regr_sxy(Aircraft_age, Arr_Delay) / sqrt(regr_sxx(Aircraft_age, Arr_Delay) * regr_syy(Aircraft_age, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Flight_Duration' AS col_b, regr_count(Aircraft_age, Flight_Duration) AS n, CASE WHEN regr_count(Aircraft_age, Flight_Duration) >= 2 AND regr_sxx(Aircraft_age, Flight_Duration) > 0 AND regr_syy(Aircraft_age, Flight_Duration) > 0 THEN regr_sxy(Aircraft_age, Flight_Duration) / sqrt(regr_sxx(Aircraft_age, Flight_Duration) * regr_syy(Aircraft_age, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Aircraft_age, Delay_Carrier) AS n, CASE WHEN regr_count(Aircraft_age, Delay_Carrier) >= 2 AND regr_sxx(Aircraft_age, Delay_Carrier) > 0 AND regr_syy(Aircraft_age, Delay_Carrier) > 0 THEN regr_sxy(Aircraft_age, Delay_Carrier) / sqrt(regr_sxx(Aircraft_age, Delay_Carrier) * regr_syy(Aircraft_age, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Delay_Weather' AS col_b, regr_count(Aircraft_age, Delay_Weather) AS n, CASE WHEN regr_count(Aircraft_age, Delay_Weather) >= 2 AND regr_sxx(Aircraft_age, Delay_Weather) > 0 AND regr_syy(Aircraft_age, Delay_Weather) > 0 THEN regr_sxy(Aircraft_age, Delay_Weather) / sqrt(regr_sxx(Aircraft_age, Delay_Weather) * regr_syy(Aircraft_age, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Delay_NAS' AS col_b, regr_count(Aircraft_age, Delay_NAS) AS n, CASE WHEN regr_count(Aircraft_age, Delay_NAS) >= 2 AND regr_sxx(Aircraft_age, Delay_NAS) > 0 AND regr_syy(Aircraft_age, Delay_NAS) > 0 THEN regr_sxy(Aircraft_age, Delay_NAS) / sqrt(regr_sxx(Aircraft_age, Delay_NAS) * regr_syy(Aircraft_age, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Delay_Security' AS col_b, regr_count(Aircraft_age, Delay_Security) AS n, CASE WHEN regr_count(Aircraft_age, Delay_Security) >= 2 AND regr_sxx(Aircraft_age, Delay_Security) > 0 AND regr_syy(Aircraft_age, Delay_Security) > 0 THEN regr_sxy(Aircraft_age, Delay_Security) / sqrt(regr_sxx(Aircraft_age, Delay_Security) * regr_syy(Aircraft_age, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Aircraft_age, Delay_LastAircraft) AS n, CASE WHEN regr_count(Aircraft_age, Delay_LastAircraft) >= 2 AND regr_sxx(Aircraft_age, Delay_LastAircraft) > 0 AND regr_syy(Aircraft_age, Delay_LastAircraft) > 0 THEN regr_sxy(Aircraft_age, Delay_LastAircraft) / sqrt(regr_sxx(Aircraft_age, Delay_LastAircraft) * regr_syy(Aircraft_age, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Aircraft_age' AS col_b, regr_count(Aircraft_age, Aircraft_age) AS n, CASE WHEN regr_count(Aircraft_age, Aircraft_age) >= 2 AND regr_sxx(Aircraft_age, Aircraft_age) > 0 AND regr_syy(Aircraft_age, Aircraft_age) > 0 THEN 1.0 END AS corr FROM d
UNION ALL
SELECT 'Aircraft_age' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Aircraft_age, Day_Of_Week) AS n, CASE WHEN regr_count(Aircraft_age, Day_Of_Week) >= 2 AND regr_sxx(Aircraft_age, Day_Of_Week) > 0 AND regr_syy(Aircraft_age, Day_Of_Week) > 0 THEN regr_sxy(Aircraft_age, Day_Of_Week) / sqrt(regr_sxx(Aircraft_age, Day_Of_Week) * regr_syy(Aircraft_age, Day_Of_Week)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Dep_Delay' AS col_b, regr_count(Day_Of_Week, Dep_Delay) AS n, CASE WHEN regr_count(Day_Of_Week, Dep_Delay) >= 2 AND regr_sxx(Day_Of_Week, Dep_Delay) > 0 AND regr_syy(Day_Of_Week, Dep_Delay) > 0 THEN regr_sxy(Day_Of_Week, Dep_Delay) / sqrt(regr_sxx(Day_Of_Week, Dep_Delay) * regr_syy(Day_Of_Week, Dep_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Arr_Delay' AS col_b, regr_count(Day_Of_Week, Arr_Delay) AS n, CASE WHEN regr_count(Day_Of_Week, Arr_Delay) >= 2 AND regr_sxx(Day_Of_Week, Arr_Delay) > 0 AND regr_syy(Day_Of_Week, Arr_Delay) > 0 THEN regr_sxy(Day_Of_Week, Arr_Delay) / sqrt(regr_sxx(Day_Of_Week, Arr_Delay) * regr_syy(Day_Of_Week, Arr_Delay)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Flight_Duration' AS col_b, regr_count(Day_Of_Week, Flight_Duration) AS n, CASE WHEN regr_count(Day_Of_Week, Flight_Duration) >= 2 AND regr_sxx(Day_Of_Week, Flight_Duration) > 0 AND regr_syy(Day_Of_Week, Flight_Duration) > 0 THEN regr_sxy(Day_Of_Week, Flight_Duration) / sqrt(regr_sxx(Day_Of_Week, Flight_Duration) * regr_syy(Day_Of_Week, Flight_Duration)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Delay_Carrier' AS col_b, regr_count(Day_Of_Week, Delay_Carrier) AS n, CASE WHEN regr_count(Day_Of_Week, Delay_Carrier) >= 2 AND regr_sxx(Day_Of_Week, Delay_Carrier) > 0 AND regr_syy(Day_Of_Week, Delay_Carrier) > 0 THEN regr_sxy(Day_Of_Week, Delay_Carrier) / sqrt(regr_sxx(Day_Of_Week, Delay_Carrier) * regr_syy(Day_Of_Week, Delay_Carrier)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Delay_Weather' AS col_b, regr_count(Day_Of_Week, Delay_Weather) AS n, CASE WHEN regr_count(Day_Of_Week, Delay_Weather) >= 2 AND regr_sxx(Day_Of_Week, Delay_Weather) > 0 AND regr_syy(Day_Of_Week, Delay_Weather) > 0 THEN regr_sxy(Day_Of_Week, Delay_Weather) / sqrt(regr_sxx(Day_Of_Week, Delay_Weather) * regr_syy(Day_Of_Week, Delay_Weather)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Delay_NAS' AS col_b, regr_count(Day_Of_Week, Delay_NAS) AS n, CASE WHEN regr_count(Day_Of_Week, Delay_NAS) >= 2 AND regr_sxx(Day_Of_Week, Delay_NAS) > 0 AND regr_syy(Day_Of_Week, Delay_NAS) > 0 THEN regr_sxy(Day_Of_Week, Delay_NAS) / sqrt(regr_sxx(Day_Of_Week, Delay_NAS) * regr_syy(Day_Of_Week, Delay_NAS)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Delay_Security' AS col_b, regr_count(Day_Of_Week, Delay_Security) AS n, CASE WHEN regr_count(Day_Of_Week, Delay_Security) >= 2 AND regr_sxx(Day_Of_Week, Delay_Security) > 0 AND regr_syy(Day_Of_Week, Delay_Security) > 0 THEN regr_sxy(Day_Of_Week, Delay_Security) / sqrt(regr_sxx(Day_Of_Week, Delay_Security) * regr_syy(Day_Of_Week, Delay_Security)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Delay_LastAircraft' AS col_b, regr_count(Day_Of_Week, Delay_LastAircraft) AS n, CASE WHEN regr_count(Day_Of_Week, Delay_LastAircraft) >= 2 AND regr_sxx(Day_Of_Week, Delay_LastAircraft) > 0 AND regr_syy(Day_Of_Week, Delay_LastAircraft) > 0 THEN regr_sxy(Day_Of_Week, Delay_LastAircraft) / sqrt(regr_sxx(Day_Of_Week, Delay_LastAircraft) * regr_syy(Day_Of_Week, Delay_LastAircraft)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Aircraft_age' AS col_b, regr_count(Day_Of_Week, Aircraft_age) AS n, CASE WHEN regr_count(Day_Of_Week, Aircraft_age) >= 2 AND regr_sxx(Day_Of_Week, Aircraft_age) > 0 AND regr_syy(Day_Of_Week, Aircraft_age) > 0 THEN regr_sxy(Day_Of_Week, Aircraft_age) / sqrt(regr_sxx(Day_Of_Week, Aircraft_age) * regr_syy(Day_Of_Week, Aircraft_age)) END AS corr FROM d
UNION ALL
SELECT 'Day_Of_Week' AS col_a, 'Day_Of_Week' AS col_b, regr_count(Day_Of_Week, Day_Of_Week) AS n, CASE WHEN regr_count(Day_Of_Week, Day_Of_Week) >= 2 AND regr_sxx(Day_Of_Week, Day_Of_Week) > 0 AND regr_syy(Day_Of_Week, Day_Of_Week) > 0 THEN 1.0 END AS corr FROM d
