"""Writers for bills, key-count pairs, metric payloads and the ledger."""
