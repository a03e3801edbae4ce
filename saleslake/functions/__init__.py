"""Column expressions shared by the operators: exact money arithmetic, date parsing, bands."""
