"""Storage layer: export and feed readers, versioned table publishing, and scratch space."""
