SELECT sender, recipient, message_id, date FROM direct_rows WHERE load_date IS NULL
