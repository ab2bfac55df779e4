-- Activity class of every event.
SELECT event_id, user_id, class FROM {ev_all}
