"""Log collection health checks and login volume metrics for assessing detection coverage."""
