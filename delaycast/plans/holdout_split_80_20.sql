SELECT flight_id, r <= round_even(n * 0.2, 0) AS is_test FROM (
    SELECT flight_id, row_number() OVER (ORDER BY u, flight_id) AS r, count(*) OVER () AS n FROM (
        SELECT flight_id, CAST(('0x' || substr(md5('42:holdout:' || CAST(flight_id AS VARCHAR)), 1, 15)) AS UBIGINT)
               / 1152921504606846976.0 AS u
        FROM (SELECT DISTINCT flight_id FROM flights) d))
