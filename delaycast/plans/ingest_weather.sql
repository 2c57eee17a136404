SELECT DISTINCT time,
       CASE WHEN isnan(tavg) THEN NULL ELSE tavg + 0.0 END AS tavg, CASE WHEN isnan(tmin) THEN NULL ELSE tmin + 0.0 END AS tmin,
       CASE WHEN isnan(tmax) THEN NULL ELSE tmax + 0.0 END AS tmax, CASE WHEN isnan(prcp) THEN NULL ELSE prcp + 0.0 END AS prcp,
       CASE WHEN isnan(snow) THEN NULL ELSE snow + 0.0 END AS snow, CASE WHEN isnan(wdir) THEN NULL ELSE wdir + 0.0 END AS wdir,
       CASE WHEN isnan(wspd) THEN NULL ELSE wspd + 0.0 END AS wspd, CASE WHEN isnan(pres) THEN NULL ELSE pres + 0.0 END AS pres,
       airport_id, CAST(time AS DATE) AS FlightDate
FROM weather
