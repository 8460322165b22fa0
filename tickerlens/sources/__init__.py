"""Sources and sinks: project tables, raw payloads, CSV staging, warehouse."""
