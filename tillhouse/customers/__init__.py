"""Customer analytics: RFM segments, cohorts, cumulative spend and predictions."""
