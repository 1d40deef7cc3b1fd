-- Payouts under the names that their columns have in a journal.
SELECT folder_id, order_number, COLUMNS(* EXCLUDE (folder_id, order_number)) AS "i_\0"
FROM income_released
