"""Tables persisted across runs. All updates are safe to interrupt and retry."""
