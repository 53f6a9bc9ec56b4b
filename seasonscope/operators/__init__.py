"""Operators of seasonscope."""
