-- The lines of unbroken fixed-width pulls, once per device, text and occurrence.
SELECT *, count(*) OVER same AS times_pulled
FROM (
    SELECT * EXCLUDE (raw_line), substr(raw_line, 1, 128) AS record_text,
           row_number() OVER (
               PARTITION BY pull_id, substr(raw_line, 1, 128) ORDER BY line_no
           )::INT AS occurrence
    FROM result_lines
    WHERE pull_id NOT IN (SELECT pull_id FROM result_lines WHERE length(raw_line) < 128)
)
WINDOW same AS (PARTITION BY area, device_id, record_text, occurrence)
QUALIFY row_number() OVER (same ORDER BY loaded_at, pull_id) = 1
