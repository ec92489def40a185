-- uses: latest_changes
SELECT * FROM latest_changes WHERE action_code <> 3
