"""Row-level column expressions and simple aggregate expressions."""
