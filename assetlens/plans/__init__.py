"""Ready queries taking a session and the folder of stored tables."""
