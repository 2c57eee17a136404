WITH y AS (
    SELECT CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 END AS DepTime_order,
           CASE WHEN Arr_Delay < 0 THEN 0.0 WHEN Arr_Delay > 60 THEN 60.0 ELSE Arr_Delay END AS y
    FROM (SELECT DISTINCT flight_id, DepTime_label, Arr_Delay FROM flights)
    WHERE Arr_Delay IS NOT NULL AND NOT isnan(Arr_Delay)
), m AS (SELECT DepTime_order, count(*) AS n, avg(y) AS mean_delay FROM y GROUP BY DepTime_order)
SELECT m.DepTime_order, m.n, m.mean_delay, avg(abs(y.y - m.mean_delay)) AS mae
FROM y JOIN m ON y.DepTime_order IS NOT DISTINCT FROM m.DepTime_order
GROUP BY m.DepTime_order, m.n, m.mean_delay
