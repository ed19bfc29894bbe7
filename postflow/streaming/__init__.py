"""Long-running Structured Streaming jobs over the posts feed and the message topic."""
