SELECT FlightDate, Dep_Airport, count(Tail_Number) AS Daily_Departure_Count
FROM f WHERE Dep_Airport IS NOT NULL GROUP BY FlightDate, Dep_Airport
