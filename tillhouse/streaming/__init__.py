"""Stream execution: triggers, timeouts, routing, bounded deduplication and progress logging."""
