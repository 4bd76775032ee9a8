-- Every patch-list cell that is not blank, with its tokens and whether they form one list.
-- A scalar is written v; a finished list or dict collapses to c, from the inside out.
WITH cells AS (
    SELECT row_id, list_column, cell_text, regexp_replace(cell_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS core
    FROM server_inventory UNPIVOT (cell_text FOR list_column IN (installed_pending_reboot, failed_patch, missing_patch))
), tokenised AS (
    SELECT *, regexp_extract_all(core,
        $$'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"$$
        || '|datetime\.datetime\((?:[^()]|\((?:[^()]|\([^()]*\))*\))*\)'
        || '|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|None|True|False|\S') AS tokens
    FROM cells
    WHERE core <> ''
), outlined AS (
    SELECT *, array_to_string(list_transform(tokens, lambda t: CASE
        WHEN t IN ('[', ']', '{', '}', ',', ':') THEN t
        WHEN length(t) > 1 OR t BETWEEN '0' AND '9' THEN 'v'
        ELSE '!' END), '') AS outline
    FROM tokenised
)
SELECT row_id, list_column, cell_text, tokens,
       outline[1] = '[' AND list_reduce(repeat([outline], 9), lambda shape, again:
           regexp_replace(shape, '\[([vc](,[vc])*,?)?\]|\{(v:[vc](,v:[vc])*,?)?\}', 'c', 'g')) = 'c' AS well_formed
FROM outlined
