WITH {{typed_lines}},
{{stored_names}},
seen AS (
    SELECT dimension, name, count(*) AS lines
    FROM typed UNPIVOT (name FOR dimension IN (channel, category, brand, color, size, country))
    GROUP BY ALL
),
spellings AS (
    SELECT dimension, name AS spelling, member_id IS NOT NULL AS is_stored,
        coalesce(lines, 0) AS lines,
        nfc_normalize(lower(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'), ' '))) AS folded
    FROM stored_names FULL JOIN seen USING (dimension, name)
)
SELECT dimension, spelling, is_stored, lines,
    first(spelling) OVER (PARTITION BY dimension, folded ORDER BY is_stored DESC, lines DESC, spelling)
        AS preferred
FROM spellings QUALIFY count(*) OVER (PARTITION BY dimension, folded) > 1
