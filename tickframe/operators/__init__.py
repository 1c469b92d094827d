"""DataFrame -> DataFrame operators: loading without duplicates, validity
rules, minute metrics, the minute panel and the feature steps."""
