"""Sources and sinks: topic records (Kafka or files), lake zones, CSV exports, keyed publishing."""
