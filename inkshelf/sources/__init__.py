"""Data sources and sinks: table definitions, the warehouse, databases and SQL files."""
