-- Newest reading time over all places, floored to the 5- and 15-minute grids.
SELECT make_timestamp(t * 1000000) AS latest_event_time,
       make_timestamp((t // 300) * 300 * 1000000) AS anchor_5min,
       make_timestamp((t // 900) * 900 * 1000000) AS anchor_15min
FROM (SELECT max("timestamp") AS t FROM readings)
WHERE t IS NOT NULL
