SELECT flight_id, Tail_Number, FlightDate, DepTime_order, Delay_LastAircraft, Flight_Order,
       PreviousFlights_Delay, Daily_Departure_Count, DayOfWeek, Month, TempDiff
FROM features
