"""Reading, writing, releasing, publishing and migrating tables."""
