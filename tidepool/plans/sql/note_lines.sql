SELECT generation, value FROM note_lines
