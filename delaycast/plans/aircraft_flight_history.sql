-- The busiest aircraft (most flights, ties by smallest registration).
, chosen AS (
    SELECT Tail_Number FROM f WHERE Tail_Number IS NOT NULL GROUP BY Tail_Number
    ORDER BY count(*) DESC, Tail_Number LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY FlightDate, DepTime_order NULLS LAST, flight_id) AS INTEGER) AS seq,
       flight_id, FlightDate, DepTime_order,
       CASE WHEN Arr_Delay < 0 THEN 0.0 WHEN Arr_Delay > 60 THEN 60.0 ELSE Arr_Delay END AS Arr_Delay,
       Delay_LastAircraft
FROM p WHERE Tail_Number = (SELECT Tail_Number FROM chosen)
