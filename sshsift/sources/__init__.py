"""I/O utilities for tables, log files, scratch space, commit logs and stream replay."""
