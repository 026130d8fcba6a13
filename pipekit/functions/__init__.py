"""Column expressions. None of them runs Python on an executor."""
