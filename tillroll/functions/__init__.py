"""Column expressions that are independent of time zone and locale."""
