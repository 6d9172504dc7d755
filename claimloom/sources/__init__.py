"""Data sources and sinks: tables, stages, CSV exports and the shared working directory."""
