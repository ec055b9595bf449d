"""Producer that converts landed exchange responses into keyed messages."""
