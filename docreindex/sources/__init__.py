"""Sources: document collections read under a fixed or an inferred schema."""
