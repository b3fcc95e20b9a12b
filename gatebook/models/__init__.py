"""Statistical models trained on attendance patterns."""
