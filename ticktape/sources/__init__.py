"""Readers and writers for feed lines, the landing table and end-of-day tables."""
