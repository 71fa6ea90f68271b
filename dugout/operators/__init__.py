"""DataFrame-to-DataFrame operators: dedup and numbering, rules, set operations, profiles, sketches,
graph components and regression."""
