-- uses: complete_dashboard
SELECT COLUMNS(lambda name: NOT starts_with(name, 'i_pro_rat'))
FROM complete_dashboard
WHERE COLUMNS('^(month_.*|store_id|country|currency|platform|store)$') IS NOT NULL
