"""Alert enrichment, triage queues and response recommendations."""
