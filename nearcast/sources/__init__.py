"""Sources and sinks: topics, file-based and database tables, and the console."""
