"""Column-level building blocks; every function returns a built-in Spark expression."""
