"""End-to-end batch jobs that read and update the event store."""
