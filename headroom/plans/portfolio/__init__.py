"""Portfolio-level analytics: concentration, composition and currency risk."""
