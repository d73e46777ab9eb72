"""Column expressions. All use Spark built-in functions, so they benefit from code generation."""
