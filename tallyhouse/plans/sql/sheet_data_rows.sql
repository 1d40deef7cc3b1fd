-- The filled rows below a header row, with that row's cells.
SELECT
    body.*,
    head.cells AS header_cells,
    list_transform(head.cells, lambda cell: lower(cell)) AS headers
FROM sheet_rows AS body
JOIN sheet_rows AS head
    ON head.sheet_id = body.sheet_id
    AND head.row_no
        = CASE body.kind WHEN 'order' THEN 1 WHEN 'income' THEN 6 WHEN 'wallet' THEN 18 END
WHERE body.row_no > head.row_no AND len(list_filter(body.cells, lambda cell: cell <> '')) > 0
