SELECT value || 'hoge' AS value FROM note_lines
