SELECT * FROM all_rows WHERE load_date IS NULL
