WITH lists AS (
    SELECT fetch_id, try_cast(body AS JSON) AS response,
           if(json_exists(response, 'records'), response -> 'records', response -> 'results') AS items
    FROM $label_responses
), items AS (
    SELECT fetch_id, item_pos::INTEGER AS item_pos, items -> item_pos::INTEGER AS item
    FROM lists, unnest(range(json_array_length(items)::BIGINT)) AS positions(item_pos)
), objects AS (
    SELECT fetch_id, item_pos, if(json_type(item, 'fields') = 'OBJECT', item -> 'fields', item) AS fields
    FROM items WHERE json_type(item) = 'OBJECT'
)
SELECT fetch_id, item_pos,
       if(json_exists(fields, 'code_insee'), fields ->> 'code_insee', '') AS code_insee,
       if(json_exists(fields, 'nom'), fields ->> 'nom', '') AS nom_commune
FROM objects
