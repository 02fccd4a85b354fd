"""Data sources and sinks: landed feed documents and stored tables."""
