-- Bytes are cut into characters and maximal invalid subparts, each of which becomes U+FFFD.
WITH texts AS (
    SELECT source_file, decode(unhex(array_to_string(list_transform(
        regexp_extract_all(
            hex(file_bytes),
            '(?:C[2-9A-F]|D.)(?:[89AB].)?'
                || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'
        ),
        lambda unit: if(regexp_full_match(unit, '[0-7].|[CD].{3}|E.{5}|F.{7}'), unit, 'EFBFBD')
    ), ''))) AS content
    FROM log_files
    WHERE hex(file_bytes) <> ''
),
split AS (
    SELECT source_file, string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS raws
    FROM texts
)
SELECT source_file, generate_subscripts(raws, 1) AS line_number, unnest(raws) AS raw FROM split
