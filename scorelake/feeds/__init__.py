"""Request planning and response parsing for the remote feed API."""
