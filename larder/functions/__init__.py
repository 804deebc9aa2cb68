"""Column builders: text cleaning, parsing, calendar, categories and order rules."""
