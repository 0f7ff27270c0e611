FROM labeled_transactions
