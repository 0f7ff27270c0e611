FROM $merged_transactions
