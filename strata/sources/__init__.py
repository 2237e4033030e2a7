"""Sources and sinks: raw tables, CSV extracts and the layered warehouse."""
