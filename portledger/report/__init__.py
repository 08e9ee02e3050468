"""The trade report: enriched lines, the fact table, ten summary layers and their JSON output."""
