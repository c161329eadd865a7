"""Jobs that analyze orders and their receipts."""
