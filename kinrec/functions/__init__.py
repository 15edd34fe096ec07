"""Column expressions for numbers, UTC timestamps and text formats."""
