"""Gold layer: dimensions, facts and analytical queries. The transformations expect cleaned input."""
