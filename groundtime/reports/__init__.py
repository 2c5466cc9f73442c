"""Read-only reports on deliveries, feed quality, downtime and the health of the store."""
