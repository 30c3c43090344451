SELECT * FROM seeded_state
