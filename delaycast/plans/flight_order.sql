SELECT flight_id, Tail_Number, FlightDate,
       CASE WHEN Tail_Number IS NOT NULL THEN row_number() OVER (PARTITION BY Tail_Number, FlightDate
            ORDER BY DepTime_order NULLS LAST, flight_id) END AS Flight_Order
FROM s WHERE Dep_Airport = 'ATL'
