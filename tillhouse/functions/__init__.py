"""Column expressions shared by the operators: parsing, money, days and labels."""
