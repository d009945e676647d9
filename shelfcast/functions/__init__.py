"""Column expressions. None of them calls Python on the executors."""
