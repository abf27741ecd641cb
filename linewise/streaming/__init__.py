"""Structured Streaming forms of the chat jobs."""
