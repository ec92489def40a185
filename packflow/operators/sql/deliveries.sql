-- Each sent event with the markers that followed it in time.
SELECT *,
       (SELECT min(g.event_at) FROM transfer_events g
        WHERE g.event_kind = 'marker_gone'
          AND g.area = d.area AND g.device_id = d.device_id AND g.file_key = d.file_key
          AND g.event_at BETWEEN d.seen_at AND d.sent_at + INTERVAL 300 SECOND) AS gone_at
FROM (
    SELECT s.event_id, s.area, s.device_id, s.file_key, s.file_id, s.event_at AS sent_at,
           min(m.event_at) AS seen_at
    FROM transfer_events s
    LEFT JOIN transfer_events m
      ON m.event_kind = 'marker_seen'
     AND m.area = s.area AND m.device_id = s.device_id AND m.file_key = s.file_key
     AND m.event_at BETWEEN s.event_at AND s.event_at + INTERVAL 30 SECOND
    WHERE s.event_kind = 'sent'
    GROUP BY ALL
) d
