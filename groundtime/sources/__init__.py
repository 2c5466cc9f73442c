"""Readers and writers for tables, the event store, workbooks and the drop zone."""
