"""Readers and writers for edge lists, score files and stored tables."""
