-- The files of both kinds, with what their paths say.
SELECT kind, file_path, make_timestamp(epoch_us(modified_at)) AS modified_at, file_text,
       split_part(file_path, '/', 1) AS prefix,
       try_strptime(regexp_extract(file_path, 'year=\d+/month=\d+/day=\d+/'),
                    'year=%Y/month=%m/day=%d/')::DATE AS folder_date,
       regexp_matches(file_path, '(^|/)[_.][^/]*$') AS hidden
FROM (SELECT 'order' AS kind, * FROM order_files UNION ALL SELECT 'alert', * FROM alert_files)
