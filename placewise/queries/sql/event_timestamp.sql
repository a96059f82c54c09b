SELECT datetime, message_ts, event_datetime FROM log_rows
