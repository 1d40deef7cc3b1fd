SELECT
    file_id,
    CASE length(modified_epoch::VARCHAR)
        WHEN 10 THEN 'seconds' WHEN 13 THEN 'milliseconds' ELSE 'rejected'
    END AS unit,
    strftime(
        epoch_ms(
            CASE unit WHEN 'seconds' THEN modified_epoch * 1000
            WHEN 'milliseconds' THEN modified_epoch END
        ),
        '%Y-%m-%d %H:%M:%S'
    ) AS utc_text
FROM remote_files
