-- uses: file_lines
WITH pairs AS (
    SELECT file_id, area, device_id, file_name,
           lag(file_id) OVER (PARTITION BY area, device_id, file_name ORDER BY saved_at, file_id)
               AS previous_file_id
    FROM exchange_files
    WHERE direction = 'sent'
      AND regexp_full_match(file_name, 'HST00[0-9]{2}\.TXT|SF[MD][0-9]{3}\.csv')
    QUALIFY previous_file_id IS NOT NULL
), new_bags AS (
    SELECT file_id, line_text FROM pairs JOIN file_lines USING (file_id)
), old_bags AS (
    SELECT p.file_id, line_text FROM pairs p JOIN file_lines l ON l.file_id = previous_file_id
)
SELECT file_id, line_text, area, device_id, file_name, previous_file_id,
       count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'removed') AS removed
FROM (
    SELECT *, 'kept' AS fate FROM (FROM new_bags INTERSECT ALL FROM old_bags)
    UNION ALL SELECT *, 'added' FROM (FROM new_bags EXCEPT ALL FROM old_bags)
    UNION ALL SELECT *, 'removed' FROM (FROM old_bags EXCEPT ALL FROM new_bags)
) JOIN pairs USING (file_id)
WHERE line_text <> ''
GROUP BY ALL
