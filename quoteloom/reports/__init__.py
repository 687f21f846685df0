"""Reports for users and assistants: summaries, the current ranking and responses to requests."""
