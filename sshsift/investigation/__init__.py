"""Investigate the scope of activity after a suspicious login."""
