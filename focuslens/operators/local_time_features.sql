-- Local wall clock, date, hour and Monday-based weekday of every event.
SELECT event_id, user_id, local_time, local_date, hour, weekday FROM {ev_all}
