"""Statistical models: robust means, regression, classification and clustering."""
