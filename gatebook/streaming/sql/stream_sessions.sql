SELECT * FROM ${sessions_strict}
