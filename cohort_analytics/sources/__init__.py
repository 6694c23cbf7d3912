"""Sources and sinks: raw exports, the message codec and shared tables."""
