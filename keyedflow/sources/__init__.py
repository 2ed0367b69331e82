"""Raw table schemas, text lines, topic records, table replay and idempotent sinks."""
