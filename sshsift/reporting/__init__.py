"""End-to-end detection runs that turn log files into JSON, CSV or text reports."""
