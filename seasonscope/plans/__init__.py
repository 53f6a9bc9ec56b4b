"""Plans of seasonscope."""
