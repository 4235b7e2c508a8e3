"""Jobs that combine operators with read, validation, write and publish steps."""
