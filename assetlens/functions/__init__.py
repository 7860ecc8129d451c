"""Column expressions: text fields, JSON staging, IPv4 numbers and scan times."""
