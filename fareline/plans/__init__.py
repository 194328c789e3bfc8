"""Query plans: DataFrame-to-DataFrame functions, one per published result."""
