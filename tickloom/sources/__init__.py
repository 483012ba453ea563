"""Table storage and parsers that convert raw vendor, broker and advisor responses into typed rows."""
