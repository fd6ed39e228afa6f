"""Text corpus preprocessing for language model training. Nothing else in Candlemill depends on this package."""
