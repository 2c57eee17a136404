SELECT flight_id, PreviousFlights_Delay FROM a
