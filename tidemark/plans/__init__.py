"""The claims model: schemas, rules, quality suites, layer jobs and reports."""
