SELECT location, parameter, instant AS measured_at, value, unit, received_at, message_id
FROM sound_messages
WHERE location IS NOT NULL AND parameter IS NOT NULL AND instant <= received_at
QUALIFY row_number() OVER (
    PARTITION BY location, parameter ORDER BY instant DESC, received_at DESC, message_id DESC) = 1
