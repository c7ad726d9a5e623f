"""Sources and sinks: message topics, stored tables and replay encoding."""
