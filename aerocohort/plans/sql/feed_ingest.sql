SELECT m.message_id, m.unique_id, m.status, s.instant AS measured_at, s.location, s.parameter,
    s.value, s.unit, s.x, s.y, s.credits
FROM parsed_messages m
LEFT JOIN sound_messages s ON s.message_id = m.message_id
