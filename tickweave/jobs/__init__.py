"""Jobs that orchestrate the producer, consumer and metrics stages."""
