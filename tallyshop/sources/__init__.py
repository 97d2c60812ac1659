"""Readers and writers: the archive, the topic, stored views and small lookups."""
