"""Threat hunting analytics for attacks that the three detection rules miss."""
