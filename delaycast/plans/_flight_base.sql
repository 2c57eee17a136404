-- Shared prefix: typed, de-duplicated flights with daypart order and the
-- incoming aircraft delay (previous unclipped Arr_Delay of the aircraft).
WITH f AS (
    SELECT DISTINCT flight_id, CAST(FlightDate AS DATE) AS FlightDate, Tail_Number, DepTime_label,
           Dep_Airport, Arr_Airport,
           CASE WHEN isnan(Arr_Delay) THEN NULL ELSE Arr_Delay + 0.0 END AS Arr_Delay,
           CASE WHEN isnan(Dep_Delay) THEN NULL ELSE Dep_Delay + 0.0 END AS Dep_Delay
    FROM flights
), s AS (
    SELECT *, CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1
                                 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 END AS DepTime_order
    FROM f
), p AS (
    SELECT *, CASE WHEN Tail_Number IS NULL THEN 0.0
                   ELSE coalesce(lag(Arr_Delay) OVER (PARTITION BY Tail_Number
                        ORDER BY FlightDate, DepTime_order NULLS LAST, flight_id), 0.0) END
              AS Delay_LastAircraft
    FROM s
), w AS (
    SELECT DISTINCT time, airport_id, CAST(time AS DATE) AS wday,
           CASE WHEN isnan(tmin) THEN NULL ELSE tmin + 0.0 END AS tmin,
           CASE WHEN isnan(tmax) THEN NULL ELSE tmax + 0.0 END AS tmax
    FROM weather
), j AS (
    SELECT p.*, w.tmin, w.tmax FROM p LEFT JOIN w ON p.Arr_Airport = w.airport_id AND p.FlightDate = w.wday
), m AS (
    SELECT median(tmin) AS mtmin, median(tmax) AS mtmax FROM j
), a AS (
    SELECT j.*, coalesce(tmin, mtmin) AS ftmin, coalesce(tmax, mtmax) AS ftmax,
           CASE WHEN Tail_Number IS NOT NULL THEN row_number() OVER (PARTITION BY Tail_Number, FlightDate
                ORDER BY DepTime_order NULLS LAST, flight_id) END AS Flight_Order,
           CASE WHEN Tail_Number IS NULL THEN 0.0 ELSE coalesce(sum(Delay_LastAircraft) OVER (
                PARTITION BY Tail_Number, FlightDate ORDER BY DepTime_order NULLS LAST, flight_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS PreviousFlights_Delay
    FROM j CROSS JOIN m WHERE Dep_Airport = 'ATL'
), features AS (
    SELECT flight_id, Tail_Number, FlightDate, DepTime_order, Delay_LastAircraft, Flight_Order,
           PreviousFlights_Delay,
           count(Flight_Order) OVER (PARTITION BY FlightDate) AS Daily_Departure_Count,
           CAST(isodow(FlightDate) - 1 AS INTEGER) AS DayOfWeek, CAST(month(FlightDate) AS INTEGER) AS Month,
           ftmax - ftmin AS TempDiff
    FROM a
)
