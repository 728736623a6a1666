"""Table sinks with idempotent writes that can be retried after a failure without duplicating rows."""
