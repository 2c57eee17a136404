SELECT 'flights' AS tbl, 'flight_id' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(flight_id AS DOUBLE)) THEN NULL ELSE CAST(flight_id AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Day_Of_Week' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Day_Of_Week AS DOUBLE)) THEN NULL ELSE CAST(Day_Of_Week AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Dep_Delay' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Dep_Delay AS DOUBLE)) THEN NULL ELSE CAST(Dep_Delay AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Dep_Delay_Tag' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Dep_Delay_Tag AS DOUBLE)) THEN NULL ELSE CAST(Dep_Delay_Tag AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Arr_Delay' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Arr_Delay AS DOUBLE)) THEN NULL ELSE CAST(Arr_Delay AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Flight_Duration' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Flight_Duration AS DOUBLE)) THEN NULL ELSE CAST(Flight_Duration AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Delay_Carrier' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Delay_Carrier AS DOUBLE)) THEN NULL ELSE CAST(Delay_Carrier AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Delay_Weather' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Delay_Weather AS DOUBLE)) THEN NULL ELSE CAST(Delay_Weather AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Delay_NAS' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Delay_NAS AS DOUBLE)) THEN NULL ELSE CAST(Delay_NAS AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Delay_Security' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Delay_Security AS DOUBLE)) THEN NULL ELSE CAST(Delay_Security AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Delay_LastAircraft' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Delay_LastAircraft AS DOUBLE)) THEN NULL ELSE CAST(Delay_LastAircraft AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'flights' AS tbl, 'Aircraft_age' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(Aircraft_age AS DOUBLE)) THEN NULL ELSE CAST(Aircraft_age AS DOUBLE) + 0.0 END AS v FROM flights)
UNION ALL
SELECT 'weather' AS tbl, 'tavg' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(tavg AS DOUBLE)) THEN NULL ELSE CAST(tavg AS DOUBLE) + 0.0 END AS v FROM weather)
UNION ALL
SELECT 'weather' AS tbl, 'tmin' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(tmin AS DOUBLE)) THEN NULL ELSE CAST(tmin AS DOUBLE) + 0.0 END AS v FROM weather)
UNION ALL
SELECT 'weather' AS tbl, 'tmax' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(tmax AS DOUBLE)) THEN NULL ELSE CAST(tmax AS DOUBLE) + 0.0 END AS v FROM weather)
UNION ALL
SELECT 'weather' AS tbl, 'prcp' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(prcp AS DOUBLE)) THEN NULL ELSE CAST(prcp AS DOUBLE) + 0.0 END AS v FROM weather)
UNION ALL
SELECT 'weather' AS tbl, 'snow' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(snow AS DOUBLE)) THEN NULL ELSE CAST(snow AS DOUBLE) + 0.0 END AS v FROM weather)
UNION ALL
SELECT 'weather' AS tbl, 'wdir' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(wdir AS DOUBLE)) THEN NULL ELSE CAST(wdir AS DOUBLE) + 0.0 END AS v FROM weather)
UNION ALL
SELECT 'weather' AS tbl, 'wspd' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(wspd AS DOUBLE)) THEN NULL ELSE CAST(wspd AS DOUBLE) + 0.0 END AS v FROM weather)
UNION ALL
SELECT 'weather' AS tbl, 'pres' AS col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST(pres AS DOUBLE)) THEN NULL ELSE CAST(pres AS DOUBLE) + 0.0 END AS v FROM weather)
