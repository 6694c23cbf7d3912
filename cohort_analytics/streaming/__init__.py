"""Stream ingestion: topic transports, the producer and the micro-batch consumer."""
