"""DataFrame operators: cleaning, gap filling, banding, summaries, features and models."""
