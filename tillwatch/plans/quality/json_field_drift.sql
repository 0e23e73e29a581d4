SELECT kind, field_name,
       CASE WHEN last_type = 'VARCHAR' THEN 'string'
            WHEN last_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(last_type) END AS json_type,
       count(*) AS occurrences, min(folder_date) AS first_date, max(folder_date) AS last_date,
       field_name IN ('eventType', 'storedAt', 'orderId', 'userId', 'total')
           OR kind = 'order' AND field_name IN ('itemCount', 'createdAt')
           OR kind = 'alert' AND field_name IN ('razones', 'detectedAt') AS in_schema
FROM ${file_objects},
     LATERAL (SELECT key AS field_name, arg_max(type, id) AS last_type FROM json_each(object) GROUP BY key)
GROUP BY kind, field_name, json_type
