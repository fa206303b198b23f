SELECT CASE WHEN contains(value, 'a') THEN 'this string has a!!!!!' ELSE value END || 'hoge' AS value FROM note_lines
