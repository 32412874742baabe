"""Structured Streaming jobs.

Logs can arrive days late, and a late login failure can still change an alert, so these jobs never
drop late data. A fully processed stream gives the same result as a single batch run, regardless of
micro-batch boundaries or order.

Each job stores its checkpoint and tables in one directory and uses the batch ID as its commit ID.
Restarting from that directory resumes the job without data loss or double counting.
"""
