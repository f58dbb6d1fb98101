"""Sync passes that write new table versions, and their versioned commit."""
