"""Small statistical models. Each is fitted by distributed aggregation and applied as a column expression."""
