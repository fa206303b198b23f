"""Sources: event lines, landed objects and files, read with declared schemas."""
