-- Shared prefix: lines of the latest text notes of the app bucket.
WITH latest AS (
  SELECT * FROM landed_objects WHERE bucket = 'app-drop-in' AND starts_with(name, 'text/')
  QUALIFY row_number() OVER (PARTITION BY bucket, name ORDER BY generation DESC) = 1
), texts AS (SELECT generation, decode(body) AS txt FROM latest),
parts AS (SELECT generation, txt, string_split_regex(txt, '\r\n|\r|\n') AS p FROM texts),
note_lines AS (
  SELECT generation,
         unnest(CASE WHEN txt = '' THEN []::VARCHAR[]
                     WHEN suffix(txt, chr(10)) OR suffix(txt, chr(13)) THEN p[1:len(p) - 1]
                     ELSE p END) AS value
  FROM parts
)
