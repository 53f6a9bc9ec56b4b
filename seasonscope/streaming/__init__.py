"""Streaming of seasonscope."""
