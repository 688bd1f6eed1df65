"""Column expressions for text cleaning, date parsing, JSON access and derived trial attributes."""
