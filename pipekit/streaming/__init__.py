"""Streaming job execution and stateful operators."""
