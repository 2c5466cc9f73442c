"""What every job needs from the cluster: settings, shared folders, scratch tables and Python workers."""
