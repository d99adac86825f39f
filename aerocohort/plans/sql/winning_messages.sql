-- The sound message that stands for each reading that has any.
SELECT * FROM sound_messages
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY received_at DESC, message_id DESC) = 1
