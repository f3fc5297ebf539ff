"""DataFrame-to-DataFrame operators: cleaning, dedupe, classes, encoding, tests, reports."""
