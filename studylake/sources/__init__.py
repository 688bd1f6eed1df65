"""Sources and sinks: the landing zone, the response archive, Bronze, databases and published tables."""
