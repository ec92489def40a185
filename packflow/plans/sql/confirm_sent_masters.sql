-- uses: master_send_states
FROM master_send_states
