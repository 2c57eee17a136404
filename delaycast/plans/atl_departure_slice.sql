SELECT flight_id, Tail_Number, FlightDate, Delay_LastAircraft, Flight_Order, PreviousFlights_Delay, TempDiff
FROM features
