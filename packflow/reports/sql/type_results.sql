-- uses: txt_results
SELECT * EXCLUDE (loaded_at) FROM txt_results
