"""Read-only searches, lookups and reports over an export or a store's latest version."""
