-- uses: txt_results
WITH flagged AS (
    SELECT *, row_number() OVER machine AS place,
           coalesce(product_code <> lag(product_code) OVER machine
                    OR started_at > lag(ended_at) OVER machine + INTERVAL 300 SECOND, true)
                        AS begins
    FROM txt_results WHERE seconds IS NOT NULL
    WINDOW machine AS (PARTITION BY area, device_id, machine_no
                       ORDER BY started_at, ended_at, pull_id, line_no)
), runs AS (
    SELECT area, device_id, machine_no, run_seq, product_code, min(started_at) AS run_start,
           max(ended_at) AS run_end, count(*) AS records,
           coalesce(sum(actual_qty), 0)::BIGINT AS packs
    FROM (SELECT *, (count(*) FILTER (begins) OVER (
                        PARTITION BY area, device_id, machine_no ORDER BY place))::INT AS run_seq
          FROM flagged)
    GROUP BY ALL
)
SELECT *, date_diff('second', lag(run_end) OVER machine, run_start) AS gap_seconds,
       coalesce(lag(product_code) OVER machine <> product_code, false) AS is_changeover
FROM runs
WINDOW machine AS (PARTITION BY area, device_id, machine_no ORDER BY run_seq)
