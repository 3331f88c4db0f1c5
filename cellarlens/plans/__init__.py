"""Domain plans: the vendor sales summary and everything computed from it."""
