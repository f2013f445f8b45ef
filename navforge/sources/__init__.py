"""Reading ledgers and exports, and writing tables, failures and reports."""
