"""Readers and writers: input tables, CSV drops, landed pages and layer tables."""
