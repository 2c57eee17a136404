SELECT flight_id, Tail_Number, FlightDate, DepTime_order,
       CASE WHEN Arr_Delay < 0 THEN 0.0 WHEN Arr_Delay > 60 THEN 60.0 ELSE Arr_Delay END AS Arr_Delay,
       Delay_LastAircraft
FROM p
