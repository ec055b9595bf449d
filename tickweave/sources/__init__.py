"""Data sources and sinks: input directories, message topics and warehouse tables."""
