"""Structured Streaming jobs that keep warehouse tables current, however late swipes arrive."""
