"""Column expressions: business-day arithmetic, text cleaning and date parsing."""
