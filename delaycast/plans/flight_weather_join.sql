WITH f AS (
    SELECT DISTINCT flight_id, CAST(FlightDate AS DATE) AS FlightDate, Dep_Airport, Arr_Airport FROM flights
), w AS (
    SELECT DISTINCT time,
           CASE WHEN isnan(tavg) THEN NULL ELSE tavg + 0.0 END AS tavg, CASE WHEN isnan(tmin) THEN NULL ELSE tmin + 0.0 END AS tmin,
           CASE WHEN isnan(tmax) THEN NULL ELSE tmax + 0.0 END AS tmax, CASE WHEN isnan(prcp) THEN NULL ELSE prcp + 0.0 END AS prcp,
           CASE WHEN isnan(snow) THEN NULL ELSE snow + 0.0 END AS snow, CASE WHEN isnan(wdir) THEN NULL ELSE wdir + 0.0 END AS wdir,
           CASE WHEN isnan(wspd) THEN NULL ELSE wspd + 0.0 END AS wspd, CASE WHEN isnan(pres) THEN NULL ELSE pres + 0.0 END AS pres,
           airport_id
    FROM weather
)
SELECT f.flight_id, f.FlightDate, f.Dep_Airport, f.Arr_Airport,
       a.time, a.tavg, a.tmin, a.tmax, a.prcp, a.snow, a.wdir, a.wspd, a.pres, a.airport_id,
       d.time AS time_dep, d.tavg AS tavg_dep, d.tmin AS tmin_dep, d.tmax AS tmax_dep, d.prcp AS prcp_dep,
       d.snow AS snow_dep, d.wdir AS wdir_dep, d.wspd AS wspd_dep, d.pres AS pres_dep, d.airport_id AS airport_id_dep
FROM f
LEFT JOIN w a ON a.airport_id = f.Arr_Airport AND a.time = strftime(f.FlightDate, '%Y-%m-%d')
LEFT JOIN w d ON d.airport_id = f.Dep_Airport AND d.time = strftime(f.FlightDate, '%Y-%m-%d')
