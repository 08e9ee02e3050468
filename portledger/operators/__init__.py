"""General-purpose DataFrame operators with exact results and balanced tasks under key skew."""
