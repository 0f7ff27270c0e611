SELECT * EXCLUDE date FROM $first_messages
