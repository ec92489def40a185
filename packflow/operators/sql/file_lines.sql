-- Every physical line of every exchanged file, with its fields as f.
SELECT *, string_split(line_text, ',') AS f
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line_text,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM (
        SELECT * EXCLUDE (file_text),
               string_split(
                   replace(regexp_replace(file_text, '^\x{FEFF}', ''), chr(13), ''), chr(10)
               ) AS lines
        FROM exchange_files
    )
)
