"""Column expressions shared by the operators: money, rates, calendar, labels."""
