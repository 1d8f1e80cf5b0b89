"""Sources and sinks: stored tables, the event topic, and the HTTP feed."""
