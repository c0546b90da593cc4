"""Readers and writers for logs, landing directories, bronze archives and stored tables."""
