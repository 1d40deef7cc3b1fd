-- uses: journal_dashboard
SELECT * FROM journal_dashboard
