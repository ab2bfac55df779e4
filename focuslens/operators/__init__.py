"""DataFrame → DataFrame operators, keyed by user_id."""
