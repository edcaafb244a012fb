"""Export customer analytics: entity resolution, RFM scoring and cohort retention."""
