"""Input readers, stored tables and scratch space."""
