"""Declared-schema input scans and the versioned state a feed carries between runs."""
