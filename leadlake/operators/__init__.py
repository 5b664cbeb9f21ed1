"""DataFrame transformations for the bronze, silver and gold layers, plus data skew handling."""
