"""DataFrame-to-DataFrame operators, grouped by the shop's data domains."""
