"""Parse raw log lines into typed login events and track every skipped line."""
