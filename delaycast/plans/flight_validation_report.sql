WITH r AS (SELECT DISTINCT flight_id, FlightDate, Tail_Number, DepTime_label, Dep_Airport, Arr_Airport, Arr_Delay FROM flights),
codes AS (SELECT DISTINCT IATA_CODE FROM airports),
wk AS (SELECT DISTINCT airport_id, time FROM weather),
x AS (
    SELECT r.*,
        (Dep_Airport IN (SELECT IATA_CODE FROM codes)) AS dep_known,
        (Arr_Airport IN (SELECT IATA_CODE FROM codes)) AS arr_known,
        EXISTS (SELECT 1 FROM wk WHERE wk.airport_id = r.Arr_Airport AND wk.time = r.FlightDate) AS arr_w,
        EXISTS (SELECT 1 FROM wk WHERE wk.airport_id = r.Dep_Airport AND wk.time = r.FlightDate) AS dep_w
    FROM r
), c AS (
    SELECT (SELECT count(*) FROM flights) - count(*) AS repeated_record,
        count(*) FILTER (WHERE Tail_Number IS NULL) AS null_tail,
        count(*) FILTER (WHERE Tail_Number IS NOT NULL AND Tail_Number <> upper(trim(Tail_Number))) AS untidy_tail,
        count(*) FILTER (WHERE DepTime_label IS NULL OR DepTime_label NOT IN ('Night', 'Morning', 'Afternoon', 'Evening')) AS unknown_daypart,
        count(*) FILTER (WHERE Dep_Airport IS NULL OR Arr_Airport IS NULL OR NOT dep_known OR NOT arr_known) AS unknown_airport,
        count(*) FILTER (WHERE Arr_Delay IS NULL OR isnan(Arr_Delay)) AS missing_delay,
        count(*) FILTER (WHERE NOT arr_w) AS no_arrival_weather,
        count(*) FILTER (WHERE NOT dep_w) AS no_departure_weather
    FROM x
)
SELECT 'repeated_record' AS rule, CAST(repeated_record AS BIGINT) AS failing FROM c
UNION ALL SELECT 'null_tail', null_tail FROM c
UNION ALL SELECT 'untidy_tail', untidy_tail FROM c
UNION ALL SELECT 'unknown_daypart', unknown_daypart FROM c
UNION ALL SELECT 'unknown_airport', unknown_airport FROM c
UNION ALL SELECT 'missing_delay', missing_delay FROM c
UNION ALL SELECT 'no_arrival_weather', no_arrival_weather FROM c
UNION ALL SELECT 'no_departure_weather', no_departure_weather FROM c
