"""Sources for input statements and sinks for job output."""
