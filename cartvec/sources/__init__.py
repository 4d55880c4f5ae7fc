"""Readers and writers: tables, topics, saved models and user vectors."""
