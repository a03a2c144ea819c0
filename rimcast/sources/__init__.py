"""Data sources and sinks: schemas, CSV I/O, table storage and working directories."""
