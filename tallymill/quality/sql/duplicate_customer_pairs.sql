-- DuckDB counts edits in bytes, so each pair's code points are first mapped to single bytes.
WITH named AS (
    SELECT customer_id, join_date, trim(regexp_replace(lower(customer_name), ' +', ' ', 'g'), ' ') AS name
    FROM complete_customers
), compared AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(a.name, letters, bytes), translate(b.name, letters, bytes)) AS edits
    FROM named a JOIN named b ON a.join_date = b.join_date AND a.customer_id < b.customer_id
    WHERE a.name <> '' AND b.name <> '' AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT customer_id_a, customer_id_b, min(edits)::INT AS distance FROM compared WHERE edits <= 2 GROUP BY ALL
