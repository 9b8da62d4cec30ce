"""Bank ledger: node allocation, transactions, balances, allocation and interest."""
