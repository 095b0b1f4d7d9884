"""Readers and writers for the inbox, stored tables and job state."""
