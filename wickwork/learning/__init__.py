"""Models trained on warehouse data: rule weights, win probability, market regimes and news."""
