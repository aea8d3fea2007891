-- uses: current_customers
-- DuckDB's levenshtein counts bytes, so each code point of a pair of names is first mapped to one byte.
WITH pairs AS (
    SELECT customer_id, entry_id, name, listed_name, list_name, a, b,
        list_distinct(string_split(a || b, '')) AS alphabet
    FROM (SELECT *, regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g') AS a FROM current_customers),
        (SELECT *, regexp_replace(lower(trim(listed_name, ' ')), ' +', ' ', 'g') AS b FROM watchlist)
    WHERE a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 2 AND levenshtein(a, b) <= 8
)
SELECT * EXCLUDE (a, b, alphabet), levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(a, '')], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(b, '')], ''))::INTEGER
        AS edit_distance
FROM pairs
WHERE edit_distance <= 2
