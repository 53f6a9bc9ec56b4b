"""Functions of seasonscope."""
