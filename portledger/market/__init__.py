"""Market research metrics computed from enriched lines: growth, taxes, brands and consumer trends."""
