"""Column-level building blocks: calendar, date cleansing, text normalisation, redaction."""
