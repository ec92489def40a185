-- uses: txt_results
SELECT area, device_id, machine_no, date_trunc('hour', moment) AS hour_start,
       count(DISTINCT moment) AS busy_seconds, count(DISTINCT (pull_id, line_no)) AS records,
       count(DISTINCT moment) / 3600 AS utilisation
FROM (SELECT *, unnest(range(started_at, ended_at, INTERVAL 1 SECOND)) AS moment
      FROM txt_results WHERE seconds > 0)
GROUP BY ALL
