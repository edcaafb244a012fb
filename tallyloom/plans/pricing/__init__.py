"""Channel price comparisons, price history and margins."""
