WITH f AS (
    SELECT DISTINCT flight_id, CAST(FlightDate AS DATE) AS FlightDate, Dep_Airport, Arr_Airport,
           CASE WHEN isnan(Arr_Delay) THEN NULL WHEN Arr_Delay < 0 THEN 0.0 WHEN Arr_Delay > 60 THEN 60.0 ELSE Arr_Delay END AS Arr_Delay
    FROM flights
), w AS (
    SELECT DISTINCT time,
           CASE WHEN isnan(tavg) THEN NULL ELSE tavg + 0.0 END AS tavg, CASE WHEN isnan(tmin) THEN NULL ELSE tmin + 0.0 END AS tmin,
           CASE WHEN isnan(tmax) THEN NULL ELSE tmax + 0.0 END AS tmax, CASE WHEN isnan(prcp) THEN NULL ELSE prcp + 0.0 END AS prcp,
           CASE WHEN isnan(snow) THEN NULL ELSE snow + 0.0 END AS snow, CASE WHEN isnan(wdir) THEN NULL ELSE wdir + 0.0 END AS wdir,
           CASE WHEN isnan(wspd) THEN NULL ELSE wspd + 0.0 END AS wspd, CASE WHEN isnan(pres) THEN NULL ELSE pres + 0.0 END AS pres,
           airport_id
    FROM weather
), jn AS (
SELECT f.flight_id, f.Arr_Delay,
       a.tavg, a.tmin, a.tmax, a.prcp, a.snow, a.wdir, a.wspd, a.pres,
       d.tavg AS tavg_dep, d.tmin AS tmin_dep, d.tmax AS tmax_dep, d.prcp AS prcp_dep,
       d.snow AS snow_dep, d.wdir AS wdir_dep, d.wspd AS wspd_dep, d.pres AS pres_dep
FROM f
LEFT JOIN w a ON a.airport_id = f.Arr_Airport AND a.time = strftime(f.FlightDate, '%Y-%m-%d')
LEFT JOIN w d ON d.airport_id = f.Dep_Airport AND d.time = strftime(f.FlightDate, '%Y-%m-%d')
), med AS (
SELECT median(Arr_Delay) AS m_Arr_Delay, median(tavg) AS m_tavg, median(tmin) AS m_tmin, median(tmax) AS m_tmax, median(prcp) AS m_prcp, median(snow) AS m_snow, median(wdir) AS m_wdir, median(wspd) AS m_wspd, median(pres) AS m_pres, median(tavg_dep) AS m_tavg_dep, median(tmin_dep) AS m_tmin_dep, median(tmax_dep) AS m_tmax_dep, median(prcp_dep) AS m_prcp_dep, median(snow_dep) AS m_snow_dep, median(wdir_dep) AS m_wdir_dep, median(wspd_dep) AS m_wspd_dep, median(pres_dep) AS m_pres_dep FROM jn
)
SELECT flight_id, coalesce(Arr_Delay, m_Arr_Delay) AS Arr_Delay, coalesce(tavg, m_tavg) AS tavg, coalesce(tmin, m_tmin) AS tmin, coalesce(tmax, m_tmax) AS tmax, coalesce(prcp, m_prcp) AS prcp, coalesce(snow, m_snow) AS snow, coalesce(wdir, m_wdir) AS wdir, coalesce(wspd, m_wspd) AS wspd, coalesce(pres, m_pres) AS pres, coalesce(tavg_dep, m_tavg_dep) AS tavg_dep, coalesce(tmin_dep, m_tmin_dep) AS tmin_dep, coalesce(tmax_dep, m_tmax_dep) AS tmax_dep, coalesce(prcp_dep, m_prcp_dep) AS prcp_dep, coalesce(snow_dep, m_snow_dep) AS snow_dep, coalesce(wdir_dep, m_wdir_dep) AS wdir_dep, coalesce(wspd_dep, m_wspd_dep) AS wspd_dep, coalesce(pres_dep, m_pres_dep) AS pres_dep
FROM jn CROSS JOIN med
