"""Column expressions shared by the operators: money, calendar and text."""
