"""Revenue trends, net revenue and rankings. Sums use exact decimals until the final output."""
