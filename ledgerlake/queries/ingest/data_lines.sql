-- The non-blank lines after each file's header, split into fields; an empty field is null.
SELECT *, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"?|[^,]*)', 1),
    lambda field: nullif(
        CASE WHEN starts_with(field, '"')
            THEN regexp_replace(regexp_extract(field, '^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
            ELSE field END, '')) AS fields
FROM (
    SELECT *, first(line_text) OVER file AS header_text, row_number() OVER file AS place
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
    WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_id))
WHERE place > 1
