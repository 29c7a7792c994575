"""Report jobs: scorecards, their variants, one-sheets and publishing."""
