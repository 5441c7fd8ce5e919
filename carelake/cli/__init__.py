"""The `carelake <command>` CLI. Each command is a function whose parameters map to command-line options."""
