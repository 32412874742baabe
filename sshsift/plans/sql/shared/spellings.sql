-- uses: attempts
-- Each written address with its canonical form, which is null if the address is invalid.
WITH parts AS (
    SELECT DISTINCT
        address_text,
        lower(split_part(address_text, '%', 1)) AS body,
        regexp_extract(body, '[^:]*$') AS tail,
        list_transform(string_split(tail, '.'), lambda x: try_cast(x AS UTINYINT)::INT) AS octets,
        len(octets) = 4 AND array_to_string(octets, '.') = tail AS is_dotted
    FROM attempts
),
halves AS (
    SELECT
        *,
        if(is_dotted,
            body[:-len(tail) - 1] || printf('%x:%x', octets[1] * 256 + octets[2], octets[3] * 256 + octets[4]),
            body) AS plain,
        list_transform(string_split(plain, '::'), lambda x: if(x = '', [], string_split(x, ':'))) AS sides,
        8 - len(flatten(sides)) AS omitted
    FROM parts
),
expanded AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(address_text, '[^%/]+(%[^%/]+)?')
            AND (len(sides) = 1 AND omitted = 0 OR len(sides) = 2 AND omitted > 0)
            AND len(list_filter(flatten(sides), lambda x: NOT regexp_full_match(x, '[0-9a-f]{1,4}'))) = 0
        THEN list_transform(
            sides[1] || list_transform(range(omitted), lambda x: '0') || coalesce(sides[2], []),
            lambda x: ('0x' || x)::INT)
        END AS words,
        ':' || array_to_string(list_transform(words, lambda x: printf('%x', x)), ':') || ':' AS fenced
    FROM halves
),
squeezed AS (
    SELECT *, list_max(list_filter(range(2, 9), lambda n: contains(fenced, ':' || repeat('0:', n)))) AS zeros
    FROM expanded
)
SELECT
    address_text,
    CASE
        WHEN is_dotted AND tail = address_text THEN address_text
        WHEN words[:6] = [0, 0, 0, 0, 0, 65535] THEN
            printf('::ffff:%d.%d.%d.%d', words[7] // 256, words[7] % 256, words[8] // 256, words[8] % 256)
        WHEN zeros IS NULL THEN trim(fenced, ':')
        ELSE replace(trim(regexp_replace(fenced, ':' || repeat('0:', zeros), '~'), ':'), '~', '::')
    END || regexp_extract(address_text, '%.*') AS source_ip
FROM squeezed
