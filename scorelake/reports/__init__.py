"""Reports built on the wide table for the dashboard and other consumers."""
