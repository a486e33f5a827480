-- uses: register_custom_class, quarantine_messages
SELECT * FROM register_custom_class
WHERE message_id IN (SELECT message_id FROM quarantine_messages)
