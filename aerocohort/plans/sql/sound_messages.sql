SELECT * FROM parsed_messages WHERE status = 'sound'
