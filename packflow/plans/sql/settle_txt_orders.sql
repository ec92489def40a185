-- uses: settled_deliveries
FROM settled_deliveries
