SELECT airport_id, CAST(time AS DATE) AS FlightDate, count(*) AS versions
FROM (SELECT DISTINCT time,
             CASE WHEN isnan(tavg) THEN NULL ELSE tavg + 0.0 END, CASE WHEN isnan(tmin) THEN NULL ELSE tmin + 0.0 END,
             CASE WHEN isnan(tmax) THEN NULL ELSE tmax + 0.0 END, CASE WHEN isnan(prcp) THEN NULL ELSE prcp + 0.0 END,
             CASE WHEN isnan(snow) THEN NULL ELSE snow + 0.0 END, CASE WHEN isnan(wdir) THEN NULL ELSE wdir + 0.0 END,
             CASE WHEN isnan(wspd) THEN NULL ELSE wspd + 0.0 END, CASE WHEN isnan(pres) THEN NULL ELSE pres + 0.0 END,
             airport_id FROM weather) v
GROUP BY airport_id, time HAVING count(*) > 1
