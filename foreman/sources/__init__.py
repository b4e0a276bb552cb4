"""Table schemas, batch and stream readers, and table writers."""
