-- uses: sheet_data_rows
SELECT sheet_id, row_no, n::INT AS column_no, nullif(header_cells[n], '') AS header, cell_text
FROM (SELECT *, generate_subscripts(cells, 1) AS n, unnest(cells) AS cell_text FROM sheet_data_rows)
WHERE cell_text <> ''
