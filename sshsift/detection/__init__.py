"""The three detection rules that turn login events into ranked alerts with evidence."""
