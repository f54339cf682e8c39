"""DataFrame-to-DataFrame operators: conforming, de-duplication, merges, checks, facts."""
