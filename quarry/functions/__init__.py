"""Column expressions shared by the operators: date parsing, bucketing, money and text helpers."""
