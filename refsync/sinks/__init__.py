"""Writers: the versioned table store, account files and request payloads."""
