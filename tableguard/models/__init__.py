"""Models that support the review: external models, such as a hosted LLM, and models trained on historical data."""
