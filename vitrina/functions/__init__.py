"""Column functions: text keys, prices and URLs."""
