-- The UTC time that the time array in column "parts" names, or null.
SELECT try(make_timestamp(parts[1], parts[2], parts[3], parts[4], parts[5], 0))
       + to_microseconds((nanos + 500) // 1000)
FROM (SELECT parts[6]::BIGINT * 1000000000 + coalesce(parts[7], 0) AS nanos)
WHERE parts[4] BETWEEN 0 AND 23 AND parts[5] BETWEEN 0 AND 59 AND nanos BETWEEN -499 AND 60000000499
