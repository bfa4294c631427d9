"""Text preprocessing for LLM training: extraction, filtering, deduplication, counting and mixing."""
