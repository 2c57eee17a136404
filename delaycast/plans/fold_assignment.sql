SELECT flight_id, CAST(least(floor(u * 10), 9) AS INTEGER) AS fold FROM (
    SELECT flight_id, CAST(('0x' || substr(md5('42:fold:' || CAST(flight_id AS VARCHAR)), 1, 15)) AS UBIGINT)
           / 1152921504606846976.0 AS u
    FROM (SELECT DISTINCT flight_id FROM flights) d)
