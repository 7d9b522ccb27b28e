"""Structured Streaming jobs that keep the word counts and the loyalty mart current."""
