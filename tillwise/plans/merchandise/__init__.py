"""Product, assortment and basket analysis: the drivers of product diversity and average ticket."""
