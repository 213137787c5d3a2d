"""Source file ingestion and warehouse table I/O."""
