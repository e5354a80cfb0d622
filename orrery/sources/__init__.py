"""File-based table readers and the versioned stores that jobs write to."""
