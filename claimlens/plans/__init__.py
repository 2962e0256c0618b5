"""Report plans: each module builds one family of reports from the raw tables."""
