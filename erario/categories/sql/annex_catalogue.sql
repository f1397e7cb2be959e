WITH annex AS (
    SELECT regexp_replace(string_agg(page_text, ' ' ORDER BY page_no), '[\s\v]+', ' ', 'g') AS text
    FROM annex_pages
), bodies AS (
    SELECT unnest(codes) AS ubigeo, generate_subscripts(codes, 1) AS position,
           unnest(regexp_split_to_array(' ' || text, ' [0-9]{1,4} [0-9]{6} ')[2:]) AS body
    FROM (
        SELECT *, regexp_extract_all(' ' || text, ' [0-9]{1,4} ([0-9]{6}) ', 1) AS codes FROM annex
    )
), records AS (
    SELECT ubigeo, position, trim(split_part(body, ' NRO UBIGEO', 1), ' ') AS names,
           [word FOR word IN regexp_extract_all(body, '[A-Z]+') IF word SIMILAR TO '[A-G]'][-1]
               AS letter
    FROM bodies
    UNION ALL
    SELECT '160405', 0, '', 'G'
)
SELECT ubigeo, IF(ubigeo = '160405', 'G', letter) AS categoria,
       replace(trim(IF(suffix(names, letter), left(names, -1), names), ' '), chr(65533), 'N')
           AS location
FROM records
WHERE letter IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ubigeo ORDER BY position DESC) = 1
