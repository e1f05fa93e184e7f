"""Record linkage: find records that refer to the same person, household or work."""
