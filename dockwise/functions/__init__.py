"""Column expressions shared by the models and reports."""
