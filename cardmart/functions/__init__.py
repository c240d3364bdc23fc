"""Column expressions: time, money, names, validation rules and CSV fields."""
