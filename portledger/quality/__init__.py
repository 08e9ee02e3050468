"""Data quality checks for exports and the reports derived from them."""
