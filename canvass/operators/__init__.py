"""Generic, skew-resistant DataFrame operators with no election-specific logic."""
