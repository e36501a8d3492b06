"""Market analysis: prices, trends, inventory, equipment, dealers and locations."""
