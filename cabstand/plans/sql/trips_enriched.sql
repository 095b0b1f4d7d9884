SELECT * FROM {{outbox_trips}}
