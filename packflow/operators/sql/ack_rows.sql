-- The rows of all acknowledgements, classed.
-- uses: file_lines
SELECT *,
       CASE WHEN f[2] = '9' AND regexp_matches(f[4], '(?s)^[^()]*\(.*\)')
                THEN regexp_extract(f[4], '\(([^)]*)\)', 1)
            WHEN f[2] = '9' AND contains(f[4], ')') AND NOT contains(f[4], '(')
                THEN split_part(f[4], ')', 1)
       END AS error_code,
       CASE WHEN error_code IN ('400040', '500030', '500050', '500060') THEN 'tolerated'
            WHEN f[2] = '9' OR len(f) < 5 THEN 'fatal'
            ELSE 'summary'
       END AS row_class
FROM file_lines
WHERE direction = 'received' AND file_name = f[1] || '_ANS.csv'
