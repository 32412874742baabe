"""Models trained on logs and closed cases."""
