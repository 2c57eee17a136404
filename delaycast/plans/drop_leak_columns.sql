SELECT DISTINCT flight_id, CAST(FlightDate AS DATE) AS FlightDate, Day_Of_Week, Airline, Tail_Number,
       Dep_Airport, DepTime_label, Arr_Airport,
       CASE WHEN isnan(Arr_Delay) THEN NULL ELSE Arr_Delay + 0.0 END AS Arr_Delay,
       CASE WHEN isnan(Flight_Duration) THEN NULL ELSE Flight_Duration + 0.0 END AS Flight_Duration,
       Distance_type,
       CASE WHEN isnan(Delay_LastAircraft) THEN NULL ELSE Delay_LastAircraft + 0.0 END AS Delay_LastAircraft,
       Manufacturer, Model, Aircraft_age, loaded_at
FROM flights
