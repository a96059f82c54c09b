SELECT * FROM ranked_copies WHERE load_date IS NULL QUALIFY precedence = min(precedence) OVER (PARTITION BY message_id)
