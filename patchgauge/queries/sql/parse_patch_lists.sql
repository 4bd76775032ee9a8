-- One row per top-level dict of a well-formed list.
WITH tokens AS (
    SELECT row_id, list_column, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM ({{list_tokens}})
    WHERE well_formed
), nested AS (
    SELECT *,
           sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT) OVER cell AS depth,
           lag(token) OVER cell AS previous,
           lag(token, 2) OVER cell AS key
    FROM tokens
    WINDOW cell AS (PARTITION BY row_id, list_column ORDER BY place)
), numbered AS (
    SELECT *, 1 + sum((token = ',' AND depth = 1)::INT) OVER (PARTITION BY row_id, list_column ORDER BY place) AS element_no
    FROM nested
), entries AS (
    SELECT row_id, list_column, element_no, place, CASE WHEN previous = ':' THEN key[2:-2] END AS key,
           CASE WHEN token[1] IN ('''', '"') THEN array_to_string(list_transform(
               regexp_extract_all(token[2:-2], '[^\\]+|\\(?:x..|u....|U........|.)'), lambda piece: CASE
                   WHEN piece[1] <> '\' THEN piece
                   WHEN piece[2] IN ('x', 'u', 'U') THEN chr(('0x' || piece[3:])::INT)
                   WHEN piece[2] IN ('t', 'n', 'r', '\', '''', '"') THEN translate(piece[2], 'tnr', E'\t\n\r')
                   ELSE piece END), '') END AS text
    FROM numbered
    WHERE (token = '{' AND depth = 2) OR (previous = ':' AND depth - (token IN ('[', '{'))::INT = 2)
)
SELECT row_id, list_column, element_no::INT AS element_no,
       arg_max_null(text, place) FILTER (key = 'KBId') AS kb_id,
       arg_max_null(text, place) FILTER (key = 'Title') AS title,
       arg_max_null(text, place) FILTER (key = 'Severity') AS severity,
       arg_max_null(text, place) FILTER (key = 'State') AS patch_state
FROM entries
GROUP BY ALL
