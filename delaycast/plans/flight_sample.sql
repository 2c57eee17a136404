SELECT * EXCLUDE (u) FROM (
    SELECT *, CAST(('0x' || substr(md5('42:sample:' || CAST(flight_id AS VARCHAR)), 1, 15)) AS UBIGINT)
              / 1152921504606846976.0 AS u
    FROM (SELECT DISTINCT flight_id, CAST(FlightDate AS DATE) AS FlightDate, Day_Of_Week, Airline, Tail_Number,
                 Dep_Airport, Dep_CityName, DepTime_label,
                 CASE WHEN isnan(Dep_Delay) THEN NULL ELSE Dep_Delay + 0.0 END AS Dep_Delay, Dep_Delay_Tag,
                 Dep_Delay_Type, Arr_Airport, Arr_CityName,
                 CASE WHEN isnan(Arr_Delay) THEN NULL ELSE Arr_Delay + 0.0 END AS Arr_Delay, Arr_Delay_Type,
                 CASE WHEN isnan(Flight_Duration) THEN NULL ELSE Flight_Duration + 0.0 END AS Flight_Duration,
                 Distance_type,
                 CASE WHEN isnan(Delay_Carrier) THEN NULL ELSE Delay_Carrier + 0.0 END AS Delay_Carrier,
                 CASE WHEN isnan(Delay_Weather) THEN NULL ELSE Delay_Weather + 0.0 END AS Delay_Weather,
                 CASE WHEN isnan(Delay_NAS) THEN NULL ELSE Delay_NAS + 0.0 END AS Delay_NAS,
                 CASE WHEN isnan(Delay_Security) THEN NULL ELSE Delay_Security + 0.0 END AS Delay_Security,
                 CASE WHEN isnan(Delay_LastAircraft) THEN NULL ELSE Delay_LastAircraft + 0.0 END AS Delay_LastAircraft,
                 Manufacturer, Model, Aircraft_age, loaded_at
          FROM flights) d
) WHERE u < 0.4
