"""Column expressions: scalar features, number parsing and window features.

Helpers return Spark SQL expression text. A whole projection is handed to
the JVM in one ``selectExpr`` call, where Catalyst parses and optimises it;
building the same plan column object by column object would cost one
Python-to-JVM round trip per function call. Every expression is a built-in,
so the work stays inside whole-stage code generation."""
