"""Column expressions shared by the operators: dtype ranges, integer shapes, byte fields."""
