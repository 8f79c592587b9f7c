"""Column expressions: cohort predicates, strict parsing and percentages."""
