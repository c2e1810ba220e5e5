"""Readers and writers for the JSON lake, photo store, stored tables, exports and databases."""
