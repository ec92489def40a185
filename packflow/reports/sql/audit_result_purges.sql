-- uses: all_pulls
WITH purges AS (
    SELECT *, lag(saved_at) OVER (PARTITION BY area, device_id ORDER BY saved_at, file_id) AS since
    FROM exchange_files WHERE direction = 'sent' AND file_name IN ('HST0125.TXT', 'SFD003.csv')
)
SELECT file_id, x.area, x.device_id, saved_at AS purged_at,
       count(*) FILTER (NOT broken) AS good_pulls,
       count(*) FILTER (broken) AS broken_pulls,
       max(loaded_at) FILTER (NOT broken) AS last_good_at,
       date_sub('second', last_good_at, saved_at) AS exposed_seconds,
       CASE WHEN good_pulls = 0 THEN 'nothing_collected'
            WHEN max(loaded_at) FILTER (broken) > last_good_at THEN 'last_pull_broken'
            WHEN bool_or(p.order_id = x.order_id AND NOT broken) THEN 'safe'
            ELSE 'no_forced_pull' END AS finding
FROM purges x
LEFT JOIN all_pulls p ON p.area = x.area AND p.device_id = x.device_id
                     AND loaded_at <= saved_at AND (loaded_at > since) IS NOT FALSE
GROUP BY file_id, x.area, x.device_id, saved_at
