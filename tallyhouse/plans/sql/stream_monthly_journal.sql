-- uses: monthly_journal
SELECT * FROM monthly_journal
