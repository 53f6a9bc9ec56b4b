"""Sources of seasonscope."""
