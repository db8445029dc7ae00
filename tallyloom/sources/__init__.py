"""Order extract readers and table storage."""
