"""CLI commands. Each is a function whose parameters, except ``spark``, become options."""
