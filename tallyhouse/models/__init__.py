"""Models trained on accounting data to predict wallet categories, release delays and payouts."""
