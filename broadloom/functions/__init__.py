"""Column expressions on sparse rows and dense vectors."""
