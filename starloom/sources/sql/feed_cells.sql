{{typed_lines}},
-- cells: one row per line and cell, with its raw text, its text unless missing, and its value.
cells AS (
    SELECT *
    FROM (
        FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no, received_at))::VARCHAR FROM sales_feed)
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    ) JOIN (
        FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no, received_at))::VARCHAR FROM feed_texts)
        UNPIVOT INCLUDE NULLS (present FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    ) USING (line_no, column_name) JOIN (
        FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no, received_at, faulty))::VARCHAR FROM typed)
        UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    ) USING (line_no, column_name)
)
