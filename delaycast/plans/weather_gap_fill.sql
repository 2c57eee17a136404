-- Every listed airport meets all others of the day; each measurement takes the nearest value.
WITH w AS (
    SELECT DISTINCT airport_id, CAST(time AS DATE) AS FlightDate, nullif(tavg, 'nan'::DOUBLE) AS tavg, nullif(tmin, 'nan'::DOUBLE) AS tmin, nullif(tmax, 'nan'::DOUBLE) AS tmax, nullif(prcp, 'nan'::DOUBLE) AS prcp, nullif(snow, 'nan'::DOUBLE) AS snow, nullif(wdir, 'nan'::DOUBLE) AS wdir, nullif(wspd, 'nan'::DOUBLE) AS wspd, nullif(pres, 'nan'::DOUBLE) AS pres FROM weather
), p AS (
    SELECT IATA_CODE AS airport_id, any_value(LATITUDE) AS lat, any_value(LONGITUDE) AS lon FROM airports WHERE IATA_CODE IS NOT NULL GROUP BY 1
), r AS (
    SELECT coalesce(k.airport_id, w.airport_id) AS airport_id, coalesce(k.FlightDate, w.FlightDate) AS FlightDate, tavg, tmin, tmax, prcp, snow, wdir, wspd, pres
    FROM (SELECT airport_id, FlightDate FROM p, (SELECT DISTINCT FlightDate FROM w)) k
    FULL JOIN w ON w.airport_id = k.airport_id AND w.FlightDate = k.FlightDate
), l AS (SELECT r.*, lat, lon FROM r JOIN p USING (airport_id) WHERE isfinite(lat) AND isfinite(lon)
), n AS (
    SELECT airport_id, FlightDate, arg_min(g.tavg, (h, g.airport_id)) FILTER (WHERE g.tavg IS NOT NULL) AS tavg,
           arg_min(g.tmin, (h, g.airport_id)) FILTER (WHERE g.tmin IS NOT NULL) AS tmin,
           arg_min(g.tmax, (h, g.airport_id)) FILTER (WHERE g.tmax IS NOT NULL) AS tmax,
           arg_min(g.prcp, (h, g.airport_id)) FILTER (WHERE g.prcp IS NOT NULL) AS prcp,
           arg_min(g.snow, (h, g.airport_id)) FILTER (WHERE g.snow IS NOT NULL) AS snow,
           arg_min(g.wdir, (h, g.airport_id)) FILTER (WHERE g.wdir IS NOT NULL) AS wdir,
           arg_min(g.wspd, (h, g.airport_id)) FILTER (WHERE g.wspd IS NOT NULL) AS wspd,
           arg_min(g.pres, (h, g.airport_id)) FILTER (WHERE g.pres IS NOT NULL) AS pres
    FROM (SELECT t.airport_id, t.FlightDate, g, pow(sin(radians(abs(t.lat - g.lat)) / 2), 2)
                 + cos(radians(least(t.lat, g.lat))) * cos(radians(greatest(t.lat, g.lat))) * pow(sin(radians(abs(t.lon - g.lon)) / 2), 2) AS h
          FROM l t JOIN l g ON t.FlightDate = g.FlightDate)
    GROUP BY 1, 2
)
SELECT r.airport_id, r.FlightDate, coalesce(r.tavg, n.tavg) AS tavg, coalesce(r.tmin, n.tmin) AS tmin, coalesce(r.tmax, n.tmax) AS tmax, coalesce(r.prcp, n.prcp) AS prcp, coalesce(r.snow, n.snow) AS snow, coalesce(r.wdir, n.wdir) AS wdir, coalesce(r.wspd, n.wspd) AS wspd, coalesce(r.pres, n.pres) AS pres,
       list_filter([CASE WHEN r.tavg IS NULL AND n.tavg IS NOT NULL THEN 'tavg' END, CASE WHEN r.tmin IS NULL AND n.tmin IS NOT NULL THEN 'tmin' END, CASE WHEN r.tmax IS NULL AND n.tmax IS NOT NULL THEN 'tmax' END, CASE WHEN r.prcp IS NULL AND n.prcp IS NOT NULL THEN 'prcp' END, CASE WHEN r.snow IS NULL AND n.snow IS NOT NULL THEN 'snow' END, CASE WHEN r.wdir IS NULL AND n.wdir IS NOT NULL THEN 'wdir' END, CASE WHEN r.wspd IS NULL AND n.wspd IS NOT NULL THEN 'wspd' END, CASE WHEN r.pres IS NULL AND n.pres IS NOT NULL THEN 'pres' END], lambda x: x IS NOT NULL) AS filled
FROM r LEFT JOIN n ON r.airport_id = n.airport_id AND r.FlightDate = n.FlightDate
