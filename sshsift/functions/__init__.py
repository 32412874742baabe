"""Column expressions for log text, timestamps and IP addresses. All run natively in the JVM."""
