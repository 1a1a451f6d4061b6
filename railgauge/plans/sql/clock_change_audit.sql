-- uses: dated_timetable
WITH times AS (
    SELECT zone, service_date, arrival_time, epoch(service_date)::BIGINT + arrival_time AS wall,
           epoch(timezone(zone, service_date::TIMESTAMP))::BIGINT + arrival_time AS flat
    FROM (
        SELECT DISTINCT service_date, arrival_time FROM dated_timetable
        WHERE abs(arrival_time::HUGEINT) < 253402300800
    ), unnest(
        ['America/New_York', 'Australia/Lord_Howe', 'Pacific/Chatham', 'Antarctica/Troll']
    ) AS zones(zone)
), guesses AS (
    -- The instants that the offsets of a day before and a day after would give.
    SELECT *,
           2 * wall - 86400 - epoch(timezone(zone, to_timestamp(wall - 86400)))::BIGINT AS by_old,
           2 * wall + 86400 - epoch(timezone(zone, to_timestamp(wall + 86400)))::BIGINT AS by_new,
           epoch(timezone(zone, to_timestamp(by_old))) = wall AS old_holds,
           epoch(timezone(zone, to_timestamp(by_new))) = wall AS new_holds
    FROM times
), judged AS (
    SELECT zone, service_date, arrival_time, flat, 'skipped' AS kind, min(instant) AS due
    FROM (SELECT *, unnest(range(by_new, by_old + 1)) AS instant
          FROM guesses WHERE NOT old_holds AND NOT new_holds)
    WHERE epoch(timezone(zone, to_timestamp(instant))) > wall
    GROUP BY ALL
    UNION ALL
    SELECT zone, service_date, arrival_time, flat,
           if(old_holds AND new_holds AND by_old <> by_new, 'repeated', 'shifted') AS kind,
           if(kind = 'shifted', if(old_holds, by_old, by_new), NULL) AS due
    FROM guesses
    WHERE (old_holds OR new_holds) AND due IS DISTINCT FROM flat
)
SELECT zone, service_date, trip_id, static_version_key, stop_sequence, line, arrival_time, kind,
       due AS scheduled_epoch, due - flat AS shift_sec
FROM dated_timetable JOIN judged USING (service_date, arrival_time)
