"""Column expressions shared by the operators. Every function maps Columns to a Column."""
