"""Column helpers, lookups and the finding row builder."""
