"""Readers and writers for text formats, input tables and job output tables."""
