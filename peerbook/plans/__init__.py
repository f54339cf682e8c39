"""Table builders and ready-to-run jobs over a data folder."""
