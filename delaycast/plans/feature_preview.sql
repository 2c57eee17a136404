SELECT CAST(row_number() OVER (ORDER BY FlightDate, DepTime_order NULLS LAST, flight_id) AS INTEGER) AS pos,
       flight_id, Tail_Number, FlightDate, DepTime_order, Delay_LastAircraft, Flight_Order,
       PreviousFlights_Delay, Daily_Departure_Count, DayOfWeek, Month, TempDiff
FROM features ORDER BY FlightDate, DepTime_order NULLS LAST, flight_id LIMIT 5
