SELECT * EXCLUDE (tier) FROM staged_instructions WHERE tier = 'device'
