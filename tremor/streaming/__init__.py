"""Structured Streaming jobs over the event topic, built from the batch operators."""
