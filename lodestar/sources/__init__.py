"""Table readers with declared schemas, and small file-system helpers."""
