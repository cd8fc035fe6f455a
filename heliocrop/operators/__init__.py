"""DataFrame → DataFrame operators: rollups, indices, merges, audits and reports."""
