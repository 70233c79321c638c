"""DataFrame operators: records, windows, scoring, reports and maintenance."""
