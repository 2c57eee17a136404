WITH f AS (
    SELECT DISTINCT flight_id, CAST(FlightDate AS DATE) AS FlightDate, Tail_Number, DepTime_label,
           Dep_Airport, Arr_Airport,
           CASE WHEN isnan(Arr_Delay) THEN NULL ELSE Arr_Delay + 0.0 END AS Arr_Delay
    FROM flights
    WHERE CAST(('0x' || substr(md5('42:sample:' || CAST(flight_id AS VARCHAR)), 1, 15)) AS UBIGINT)
          / 1152921504606846976.0 < 0.4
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
)
SELECT flight_id, Tail_Number, FlightDate, DepTime_order,
       CASE WHEN Arr_Delay < 0 THEN 0.0 WHEN Arr_Delay > 60 THEN 60.0 ELSE Arr_Delay END AS Arr_Delay,
       Delay_LastAircraft
FROM p
