-- uses: txt_results, csv_results
SELECT 'txt' AS source, * FROM txt_results
UNION ALL BY NAME
SELECT 'csv' AS source, * FROM csv_results
