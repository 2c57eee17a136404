-- Late flights in a row: the number of other flights before them in the aircraft's day is the same.
, d AS (
    SELECT *, coalesce(Arr_Delay >= 15, false) AS late, row_number() OVER o AS place,
           count(*) FILTER (WHERE NOT coalesce(Arr_Delay >= 15, false)) OVER o AS run
    FROM s WHERE Tail_Number IS NOT NULL
    WINDOW o AS (PARTITION BY Tail_Number, FlightDate ORDER BY DepTime_order NULLS LAST, flight_id ROWS UNBOUNDED PRECEDING)
)
SELECT min_by(flight_id, place) AS first_flight_id, Tail_Number, FlightDate, min_by({'a': Dep_Airport}, place).a AS Dep_Airport,
       min_by(Arr_Delay, place) AS first_delay, max_by(flight_id, place) AS last_flight_id, count(*) AS flights,
       sum(Arr_Delay) - min_by(Arr_Delay, place) AS later_delay
FROM d WHERE late GROUP BY Tail_Number, FlightDate, run
