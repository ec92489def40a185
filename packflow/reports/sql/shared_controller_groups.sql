WITH RECURSIVE links AS (
    SELECT a.device_row, b.device_row AS other FROM devices a JOIN devices b USING (device_id)
    UNION
    SELECT a.device_row, b.device_row FROM devices a JOIN devices b USING (address)
), reachable AS (
    FROM links
    UNION
    SELECT r.device_row, l.other FROM reachable r JOIN links l ON l.device_row = r.other
), members AS (
    SELECT area, device_id, min(other) AS group_row
    FROM devices JOIN reachable USING (device_row) GROUP BY ALL
)
SELECT *, count(*) OVER same AS group_devices, count(DISTINCT area) OVER same AS group_areas
FROM members
WINDOW same AS (PARTITION BY group_row)
