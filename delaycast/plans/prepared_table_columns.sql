, v AS (
    SELECT DISTINCT time, nullif(tavg, 'nan'::DOUBLE) AS tavg, nullif(tmin, 'nan'::DOUBLE) AS tmin, nullif(tmax, 'nan'::DOUBLE) AS tmax, nullif(prcp, 'nan'::DOUBLE) AS prcp, nullif(snow, 'nan'::DOUBLE) AS snow, nullif(wdir, 'nan'::DOUBLE) AS wdir, nullif(wspd, 'nan'::DOUBLE) AS wspd, nullif(pres, 'nan'::DOUBLE) AS pres, airport_id FROM weather
), x AS (
    SELECT q.* REPLACE (CASE WHEN isnan(q.Arr_Delay) THEN NULL WHEN q.Arr_Delay < 0 THEN 0 WHEN q.Arr_Delay > 60 THEN 60 ELSE q.Arr_Delay END AS Arr_Delay,
                        nullif(q.Flight_Duration, 'nan'::DOUBLE) AS Flight_Duration, CAST(q.Aircraft_age AS DOUBLE) AS Aircraft_age),
           b.time, b.tavg, b.tmin, b.tmax, b.prcp, b.snow, b.wdir, b.wspd, b.pres, b.airport_id,
           d.time AS time_dep, d.tavg AS tavg_dep, d.tmin AS tmin_dep, d.tmax AS tmax_dep, d.prcp AS prcp_dep, d.snow AS snow_dep, d.wdir AS wdir_dep, d.wspd AS wspd_dep, d.pres AS pres_dep, d.airport_id AS airport_id_dep
    FROM (SELECT DISTINCT * FROM flights) q
    LEFT JOIN v b ON b.airport_id = q.Arr_Airport AND b.time = strftime(CAST(q.FlightDate AS DATE), '%Y-%m-%d')
    LEFT JOIN v d ON d.airport_id = q.Dep_Airport AND d.time = strftime(CAST(q.FlightDate AS DATE), '%Y-%m-%d')
), med AS (
    SELECT median(Arr_Delay) AS Arr_Delay, median(Flight_Duration) AS Flight_Duration, median(Aircraft_age) AS Aircraft_age, median(tavg) AS tavg, median(tmin) AS tmin, median(tmax) AS tmax, median(prcp) AS prcp, median(snow) AS snow, median(wdir) AS wdir, median(wspd) AS wspd, median(pres) AS pres, median(tavg_dep) AS tavg_dep, median(tmin_dep) AS tmin_dep, median(tmax_dep) AS tmax_dep, median(prcp_dep) AS prcp_dep, median(snow_dep) AS snow_dep, median(wdir_dep) AS wdir_dep, median(wspd_dep) AS wspd_dep, median(pres_dep) AS pres_dep FROM x
)
SELECT x.flight_id, f.FlightDate, x.Day_Of_Week, x.Tail_Number, x.Dep_Airport, coalesce(x.Arr_Delay, m.Arr_Delay) AS Arr_Delay, coalesce(x.Flight_Duration, m.Flight_Duration) AS Flight_Duration, x.Distance_type,
       f.Delay_LastAircraft, x.Manufacturer, x.Model, coalesce(x.Aircraft_age, m.Aircraft_age) AS Aircraft_age, x.loaded_at, f.DepTime_order,
       x.time, coalesce(x.tavg, m.tavg) AS tavg, coalesce(x.tmin, m.tmin) AS tmin, coalesce(x.tmax, m.tmax) AS tmax, coalesce(x.prcp, m.prcp) AS prcp, coalesce(x.snow, m.snow) AS snow, coalesce(x.wdir, m.wdir) AS wdir, coalesce(x.wspd, m.wspd) AS wspd, coalesce(x.pres, m.pres) AS pres, x.airport_id,
       x.time_dep, coalesce(x.tavg_dep, m.tavg_dep) AS tavg_dep, coalesce(x.tmin_dep, m.tmin_dep) AS tmin_dep, coalesce(x.tmax_dep, m.tmax_dep) AS tmax_dep, coalesce(x.prcp_dep, m.prcp_dep) AS prcp_dep, coalesce(x.snow_dep, m.snow_dep) AS snow_dep, coalesce(x.wdir_dep, m.wdir_dep) AS wdir_dep, coalesce(x.wspd_dep, m.wspd_dep) AS wspd_dep, coalesce(x.pres_dep, m.pres_dep) AS pres_dep, x.airport_id_dep,
       f.Flight_Order, f.PreviousFlights_Delay, f.Daily_Departure_Count, f.DayOfWeek, f.Month, f.TempDiff,
       list_filter(['Airline_' || x.Airline, 'DepTime_label_' || x.DepTime_label, 'Arr_Airport_' || x.Arr_Airport], lambda i: i IS NOT NULL) AS indicators
FROM x JOIN features f ON x.flight_id = f.flight_id CROSS JOIN med m
