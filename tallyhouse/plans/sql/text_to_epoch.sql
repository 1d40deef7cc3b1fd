-- uses: sheet_records
SELECT
    sheet_id, row_no, column_no, cell_text,
    CASE WHEN strftime(moment, '%Y-%m-%d %H:%M:%S') = cell_text
        THEN epoch(moment)::BIGINT END AS epoch_seconds,
    epoch_seconds * 1000 AS epoch_millis,
    epoch_seconds IS NULL AS rejected
FROM (SELECT *, try_strptime(cell_text, '%Y-%m-%d %H:%M:%S') AS moment FROM sheet_records)
WHERE lower(header) = 'tanggal transaksi'
