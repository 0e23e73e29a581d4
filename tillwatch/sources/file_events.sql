-- The event rows in the files of both kinds. Of a repeated name the last value counts.
WITH fields AS (
    SELECT * EXCLUDE (object),
           (SELECT json_group_object(key, value)
            FROM (SELECT key, arg_max(value, id) AS value FROM json_each(object) GROUP BY key)) AS f
    FROM ${file_objects}
),
typed AS (
    SELECT * EXCLUDE (f),
           f ->> 'eventType' AS event_type,
           CASE WHEN regexp_full_match(f ->> 'storedAt', '\d{4}-\d\d-\d\d[ T][0-2]\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(f ->> 'storedAt' AS TIMESTAMP) END AS stored_at,
           CASE WHEN json_type(f, 'orderId') LIKE '%INT' THEN try_cast(f ->> 'orderId' AS BIGINT)
           END AS order_id,
           CASE WHEN json_type(f, 'userId') LIKE '%INT' THEN try_cast(f ->> 'userId' AS BIGINT)
           END AS user_id,
           try_cast(f ->> 'total' AS DECIMAL(18, 2)) AS total,
           CASE WHEN json_type(f, 'itemCount') LIKE '%INT' THEN try_cast(f ->> 'itemCount' AS INTEGER)
           END AS item_count,
           CASE json_type(f, 'razones') WHEN 'ARRAY' THEN f ->> '$.razones[*]' END AS razones,
           CASE kind WHEN 'order' THEN f -> 'createdAt' ELSE f -> 'detectedAt' END AS time_array
    FROM fields
),
timed AS (
    SELECT * EXCLUDE (time_array),
           CASE WHEN regexp_full_match(time_array::VARCHAR, '\[((-?\d+|null),?)*\]')
                THEN try(time_array::INTEGER[]) END AS parts
    FROM typed
)
SELECT * EXCLUDE (parts), ${decoded_time} AS event_time FROM timed
