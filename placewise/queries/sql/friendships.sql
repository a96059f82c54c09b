SELECT user_id, contact_id FROM symmetric_contacts WHERE two_way
